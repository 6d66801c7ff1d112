"""Generate a fuzzed copy of the standard tables with many more edge-case values.

All strings, JSON documents and timestamps below are synthetic, many deliberately malformed.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Key columns and non-nullable columns. All other columns may hold any value of their type.
STABLE_COLUMNS = {
    "inference_logs": ["id", "event_time", "log_type", "written_at"],
    "stored_files": ["path", "content", "modified_at"],
    "baseline_rows": ["row_id"],
    "production_rows": ["inference_id", "deployment", "event_time", "written_at"],
    "span_logs": ["span_id", "trace_id", "written_at"],
    "judged_answers": ["trace_id", "answered_at"],
    "call_log": ["call_id", "event_time", "input_row_id", "minibatch_id", "written_at"],
    "bench_records": ["record_id", "dataset", "split", "task"],
    "scoring_results": ["result_id", "dataset", "kind", "model", "request"],
    "eval_vectors": ["text_id", "corpus", "kind"],
    "demand_series": ["sku", "state", "store_id", "week_start"],
    "image_boxes": ["box_id", "image_path", "source"],
    "events": ["event_id"],
    "conversations": ["conv_id"],
}

TEXTS = (
    "",
    " ",
    "\r",
    " a\r\nb\rc\n",
    '"',
    '"quoted", \\"escaped\\" \\',
    "it's 100%",
    "null",
    "NaN",
    "Other",
    "#x\t\x0b\f",
    " no-break line\u0085",
    "﻿mark",
    "😀 ￮ é",
    "+7",
    "007",
    "- 5, 12 654. 1.5.",
    "(B) it is (\n)",
    "\\boxed{{a}\\frac1{2}\\sqrt😀} \\boxed{",
    ".5 \\boxed{}",
    "B-X I-X I-Y B-Y O I-X B-X",
    "```python\nreturn 1\ndef f():",
)
NUMBERS = (math.nan, math.inf, -math.inf, -0.0, 0.0, 1.0, -3.5, 0.05, 250.0)
INTEGERS = (0, -1, 1, 200, -408, 2**31 - 1)
DOCUMENTS = (
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "[null]",
    "[{}, 1]",
    "[{}]",
    '{"a": 1} junk',
)
JSON_VALUES = (None, 7, "7", "", True, [], [1], {})
TIMES = (
    "2025-02-28T00:00:00Z",
    "2025-03-02 00:00:00",
    "2025-03-01T23:59:59.9999994-00:00",
    "2025-02-28 01:00:00-09:30",
    "2025-03-01T12:00:61",
    "2025-03-01",
    " 2025-03-01T12:00:00Z",
    "2025-03-01T12:00:00Z\n",
)
FILES = {
    "docs/v2/pkg/__init__.py": "import os",
    "docs/v2/.hidden/a:b 100%25 #1?.md": "intro\r\n# \r\n# Second\r\n",
    "docs/v2/[x]*/{y}.html": "<HEAD><TITLE> T&amp;U </TITLE></HEAD>a<b>c</b><SCRIPT>1<2</SCRIPT> d",
    "docs/v2/../escape.txt": "stays inside",
    "docs/v2/blank.txt": " \n",
    "docs/v2/exact.txt": "word " * 1536,
}
JSON_COLUMNS = ("data", "attributes", "payload", "request", "response")


def write_fuzzed_tables(
    source: str, target: Path, rate: float = 0.02, seed: int = 0
) -> str:
    """Copy the tables in ``source``, replacing each fuzzable value with probability ``rate``."""
    for file in Path(source).glob("*.parquet"):
        table = pq.read_table(file)
        if stable_cols := STABLE_COLUMNS.get(file.stem):
            rows = [
                _fuzz_row(row, table.schema, stable_cols, rate, seed)
                for row in table.to_pylist()
            ]
            if file.stem == "stored_files":
                rows += [
                    rows[0] | {"path": p, "content": t.encode()}
                    for p, t in FILES.items()
                ]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target / file.name)
    return str(target)


def _fuzz_row(
    row: dict, schema: pa.Schema, stable_cols: list[str], rate: float, seed: int
) -> dict:
    # Seed from the row's contents so that duplicate rows remain duplicates.
    fuzzer = _Fuzzer(random.Random(repr((seed, row))), rate)
    fuzzable_fields = [field for field in schema if field.name not in stable_cols]
    row = row | {
        field.name: fuzzer.value(row[field.name], field) for field in fuzzable_fields
    }
    if "request" in row:
        row["request"] = fuzzer.document(row["request"])
    if "event_time" in row and fuzzer.strikes():
        delay_us = fuzzer.choose([600_000_000, 600_000_001, 0, -3_600_000_000])
        row["event_time"] = row["written_at"] - timedelta(microseconds=delay_us)
    return row


class _Fuzzer:
    def __init__(self, rng: random.Random, rate: float) -> None:
        self.choose = rng.choice
        self.strikes = lambda: rng.random() < rate

    def value(self, value, field: pa.Field):
        dtype = field.type
        if value is None or self.strikes() and self.choose([True, False, False]):
            return None
        if field.name in JSON_COLUMNS:
            return self.document(value)
        if pa.types.is_struct(dtype):
            return {child.name: self.value(value[child.name], child) for child in dtype}
        if pa.types.is_list(dtype) and (field.name != "embedding" or self.strikes()):
            return (
                []
                if self.strikes()
                else [self.value(item, dtype.value_field) for item in value]
            )
        if not self.strikes():
            return value
        if pa.types.is_string(dtype):
            return self.choose(TIMES if field.name.endswith("_time") else TEXTS)
        if pa.types.is_floating(dtype):
            return self.choose(NUMBERS[:-1] if pa.types.is_float32(dtype) else NUMBERS)
        return self.choose(INTEGERS) if pa.types.is_integer(dtype) else value

    def document(self, text: str) -> str:
        if self.strikes():
            return self.choose(DOCUMENTS)
        try:
            return json.dumps(self._retyped(json.loads(text)), separators=(",", ":"))
        except ValueError:
            return text

    def _retyped(self, node):
        if self.strikes():
            return self.choose(JSON_VALUES)
        if isinstance(node, dict):
            return {key: self._retyped(child) for key, child in node.items()}
        return (
            [self._retyped(child) for child in node] if isinstance(node, list) else node
        )
