"""Test the CLI for the corpus operators."""

import shlex

import pytest

from modelkeel.llm import commands
from tests.llm.support import generate_prose, tokenizer_file

# Command -> (CLI options, output subpath, output column to check).
CASES = {
    "score-quality": ("--labels TABLE", "", "score"),
    "apply-rules": ("""--limits '{"min_words": 3}'""", "", "kept"),
    "drop-templates": ("""--tree '{"min_documents": 2}'""", "", "n_removed_lines"),
    "judge-urls": ("""--rules '[["block", "example.org"]]'""", "", "verdict"),
    "scan-licenses": ("", "", "licenses"),
    "near-dedup": ("--report", "", "component_id"),
    "mark-benchmarks": ("--benchmark TABLE", "", "spans"),
    "mix": ("""--weights '{"site": 1}' --total 40""", "", "copy"),
    "format-pairs": ("--rejected TABLE", "", "prompt"),
    "write-tokens": ("--tokenizer VOCABULARY --end-id 1", "/blocks", "payload"),
    "encode": ("--model PIECES --begin --end", "", "token_ids"),
    "decode": ("--model PIECES --ids numbers", "", "decoded"),
    "compare-sources": ("", "", "value"),
    "mine-phrases": ("""--mining '{"min_count": 2}'""", "", "phrase"),
}


@pytest.fixture
def run(spark, corpus, tmp_path, output, monkeypatch):
    """Return a command runner backed by one synthetic table with the columns of all input types."""
    monkeypatch.setattr(commands, "build_session", lambda: spark)
    id_aliases = (
        f"doc_id AS {name}" for name in ("item_id", "conv_id", "turn", "quality")
    )
    df = corpus([generate_prose(1, 20), (generate_prose(1, 20), "other")])
    df = df.selectExpr("*", "'en' AS lang", "array(264) AS numbers")
    df = df.selectExpr(
        "*", *id_aliases, "'user' AS role", "'http://example.org/' AS url"
    )
    df.write.parquet(path := str(tmp_path / "table"))

    def run_command(command_line):
        command_line = command_line.replace("TABLE", path).replace(
            "VOCABULARY", tokenizer_file()
        )
        command_line = command_line.replace(
            "PIECES", tokenizer_file("piece_bpe_32k.model")
        )
        return commands.main(
            [*shlex.split(command_line), "--input", path, "--output", output]
        )

    return run_command


@pytest.mark.parametrize(
    "command", [cmd.__name__.replace("_", "-") for cmd in commands.COMMANDS]
)
def test_command_writes_output(spark, run, output, command):
    options, subpath, column = CASES[command]
    assert run(f"{command} {options}") == 0
    assert spark.read.parquet(output + subpath).first()[column] is not None


def test_invalid_input_returns_error_exit_code(run):
    assert run("near-dedup --threshold 2") == 1
