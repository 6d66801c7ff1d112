"""A question-answering benchmark from solved examples to its report, in one job."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.answers import Cleaning, clean_reply
from modelkeel.functions.columns import alias_sql_exprs, pack_keys, alias_columns
from modelkeel.functions.json_values import json_literal
from modelkeel.functions.overlap import word_match_scores
from modelkeel.jobs.scoring import FailurePolicy, run_benchmark
from modelkeel.operators.core.frames import (
    run_concurrently,
    with_columns_evaluated_once,
)
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.datasets import prompts
from modelkeel.operators.scoring.endpoint import Endpoint
from modelkeel.sources.tables import write_jsonl
from modelkeel.workspace import pin, materialize_as_parquet

_REPORT_SECTIONS = {
    "quality": {
        "cases": "count(*)",
        "exact_match": "avg(int(exact_match))",
        "f1": "avg(f1)",
    },
    "latency": {
        f"{stat}_ms": f"{stat}(time_taken_ms)" for stat in ("min", "avg", "max")
    },
}


@dataclass(frozen=True)
class FewShotSetup:
    """Configuration for building prompts and parsing responses, saved with the results.

    ``sent`` lists columns to include in each request alongside the prompt and ``extra_fields``.
    """

    shots: int
    cleaning: Cleaning = Cleaning()
    prefix: str = ""
    separator: str = "\n\n"
    sent: Sequence[str] = ()
    extra_fields: Mapping[str, Any] = field(default_factory=dict)
    policy: FailurePolicy = FailurePolicy()


def benchmark_few_shot(
    cases: DataFrame,
    example_pool: DataFrame,
    output: str,
    endpoint: Endpoint,
    config: FewShotSetup,
    key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Send each case's ``text`` as a few-shot prompt and score the response against ``answers``.

    Cases in a group share the same examples: the group's ``example_pool`` rows with the lowest
    keys, each with its first answer. Writes ``prompts``, raw responses with ground truth and
    timings under ``scoring``, cleaned and scored ``predictions``, and one record per group in
    ``results``. Returns the scored cases, each with its group's mean ``quality``. Reruns send only
    prompts that changed or received no response.
    """
    for df in (cases, example_pool):
        require_columns(df, [key, *by, "text", "answers"], "the benchmark")
    examples = example_pool.withColumn("completion", F.get("answers", 0))
    requests = prompts.with_first_shots(cases, examples, by, key, config.shots).select(
        key,
        *by,
        *config.sent,
        prompts.completion_prompt(config.prefix, config.separator).alias("prompt"),
        F.array_compact("answers").alias("ground_truth"),
    )
    requests = pin(requests)
    write_jsonl(requests.drop(*config.sent), f"{output}/prompts")
    request_args = "completion", config.extra_fields, config.policy, config.sent
    responses = run_benchmark(
        requests, f"{output}/scoring", endpoint, key, *request_args
    )
    predictions = with_columns_evaluated_once(
        responses, prediction=clean_reply("prediction", config.cleaning)
    )
    scored_predictions = with_columns_evaluated_once(
        predictions, match=word_match_scores("prediction", "ground_truth")
    )
    scored_cases = scored_predictions.select(
        key, *by, "prediction", "match.*", "time_taken_ms"
    )
    scored_cases = pin(scored_cases.withColumn("_group", pack_keys(by)))
    sections = {
        name: F.struct(*alias_sql_exprs(**agg_exprs))
        for name, agg_exprs in _REPORT_SECTIONS.items()
    }
    results = materialize_as_parquet(
        scored_cases.groupBy("_group", *by).agg(*alias_columns(sections))
    )
    records = results.drop("_group").withColumn(
        "parameters", json_literal(asdict(config))
    )
    run_concurrently(
        cases.sparkSession,
        partial(write_jsonl, scored_cases.drop("_group"), f"{output}/predictions"),
        partial(write_jsonl, records, f"{output}/results"),
    )
    return scored_cases.join(results.select("_group", "quality"), "_group").drop(
        "_group"
    )
