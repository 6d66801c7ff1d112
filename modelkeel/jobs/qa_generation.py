"""Job that uses a language model to generate question-answer pairs for retrieval evaluation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import make_model_udf
from modelkeel.functions.json_values import json_string, parse_json
from modelkeel.functions.numbers import random_key
from modelkeel.functions.text import has_text
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.guards import guard_row_loss
from modelkeel.operators.core.ordering import with_position
from modelkeel.sources.journal import run_with_journal
from modelkeel.sources.tables import write_table

QUESTION_STYLES = ("short_answer", "long_answer", "summary", "boolean")

Writer = Callable[[str, str], str | None]
"""Given one of `QUESTION_STYLES` and a context, returns JSON with ``question`` and ``answer``."""


def generate_qa_pairs(
    chunks: DataFrame,
    output: str,
    qa_generator: Writer,
    sample_size: int = 100,
    seed: int = 0,
    file_format: str = "jsonl",
    threads: int = 1,
) -> DataFrame:
    """Randomly sample ``sample_size`` chunks and write a QA pair for each to ``pairs``.

    Question styles are assigned round-robin. Responses are journaled, so a rerun calls the model
    only for chunks that changed or got no response. Responses that are not the expected JSON are
    dropped, and the job fails if there are too many of them.
    """
    key_cols = ["source", "chunk_no"]
    candidates = chunks.select(
        *key_cols, "content", random_key(seed, *key_cols).alias("lot")
    )
    sampled_df = with_position(
        candidates.orderBy("lot", *key_cols).limit(sample_size), [], ["lot", *key_cols]
    )
    style = F.lit(list(QUESTION_STYLES))[
        F.expr(f"int(position % {len(QUESTION_STYLES)})")
    ]
    requests_df = sampled_df.select(
        *key_cols, style.alias("style"), F.col("content").alias("context")
    )
    response = make_model_udf(qa_generator, "string", threads)("style", "context")
    responses_df = run_with_journal(
        requests_df,
        lambda df: df.withColumn("reply", response),
        f"{output}/journal",
        F.isnull("reply"),
    )
    parsed_df = with_columns_evaluated_once(
        responses_df, reply=parse_json("reply")
    ).select(
        *key_cols,
        "style",
        json_string("reply", "$.question").alias("question"),
        json_string("reply", "$.answer").alias("answer"),
        "context",
    )
    is_valid = has_text("question") & has_text("answer")
    qa_pairs = guard_row_loss(parsed_df, is_valid, "got no usable reply")
    write_table(qa_pairs, f"{output}/pairs", file_format)
    return qa_pairs
