"""Test invariants shared by all operators: empty input, arbitrary extra columns and query plans."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from modelkeel.llm.collocations import Mining, mine_collocations
from modelkeel.llm.decontamination import with_contamination
from modelkeel.llm.divergence import Audit, audit_sources
from modelkeel.llm.licenses import with_licenses
from modelkeel.llm.line_templates import drop_template_lines
from modelkeel.llm.mixing import mix_sources, repetition_rates
from modelkeel.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from modelkeel.llm.piece_model import read_piece_model
from modelkeel.llm.pieces import decode_pieces, encode_pieces
from modelkeel.llm.preferences import format_preferences
from modelkeel.llm.quality_classifier import fit_quality_classifier, with_quality_score
from modelkeel.llm.quality_rules import apply_quality_rules
from modelkeel.llm.token_files import Tokenization, read_token_files, write_token_files
from modelkeel.llm.url_filter import filter_urls
from modelkeel.workspace import get_shared_folder
from tests.llm.support import CLASHING_NAMES, generate_prose, tokenizer_file
from tests.support import assert_same, recorded_plans, records


def classify(docs):
    labels = docs.withColumn("quality", F.col("doc_id") % 2)
    return with_quality_score(docs, fit_quality_classifier(docs, labels))


def round_trip(docs):
    path = f"{get_shared_folder(docs.sparkSession)}/{uuid.uuid4().hex}"
    write_token_files(docs, path, Tokenization(tokenizer_file(), 1), order=["source"])
    return read_token_files(docs.sparkSession, path)


def as_preferences(docs):
    turns = docs.withColumns({"turn": F.lit(0), "role": F.lit("assistant")})
    return format_preferences(
        turns, turns.withColumn("text", F.lit("no")), pair_column="doc_id"
    )


def through_pieces(docs):
    model = read_piece_model(tokenizer_file("piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(docs, model), model)


OPERATORS = {
    "quality_classifier": classify,
    "line_templates": drop_template_lines,
    "token_files": round_trip,
    "url_filter": lambda docs: filter_urls(
        docs, F.col("doc_id") > 1, url_column="text"
    ),
    "licenses": with_licenses,
    "quality_rules": lambda docs: apply_quality_rules(docs, "source"),
    "mixing": lambda docs: mix_sources(
        docs, repetition_rates(docs, {"site": 1}, total=30)
    ),
    "preferences": as_preferences,
    "find_near_duplicates": find_near_duplicates,
    "drop_near_duplicates": drop_near_duplicates,
    "decontamination": lambda docs: with_contamination(
        docs, docs, item_column="doc_id"
    ),
    "pieces": through_pieces,
    "divergence": lambda docs: audit_sources(
        docs, Audit(1), "text", "source", "doc_id"
    ),
    "collocations": lambda docs: mine_collocations(
        docs, Mining(4, 2), language_column="source"
    ),
}
NUMPY_OPERATORS = {
    "quality_classifier",
    "token_files",
    "mixing",
    "find_near_duplicates",
    "drop_near_duplicates",
    "pieces",
    "divergence",
    "collocations",
}
RESHAPING_OPERATORS = {
    "token_files",
    "preferences",
    "find_near_duplicates",
    "divergence",
    "collocations",
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_and_empty_input_preserves_schema(
    corpus, name
):
    docs = corpus(
        [
            generate_prose(1, 30),
            generate_prose(1, 30),
            "http://example.org/a All rights reserved.",
        ]
    )
    # Deliberately corrupt every text by appending an invalid UTF-8 byte.
    docs = docs.withColumn("text", F.expr("text || string(unhex('FF'))"))
    baseline_df = OPERATORS[name](docs)
    extra_columns_df = OPERATORS[name](
        docs.withColumns({extra: F.lit("mine") for extra in CLASHING_NAMES})
    )
    rows = records(extra_columns_df)

    assert_same(
        [{column: row[column] for column in baseline_df.columns} for row in rows],
        records(baseline_df),
    )
    passthrough_columns = [
        extra for extra in CLASHING_NAMES if extra.lower() not in baseline_df.columns
    ]
    if name not in RESHAPING_OPERATORS:
        assert {row[extra] for row in rows for extra in passthrough_columns} == {"mine"}
    empty_df = OPERATORS[name](corpus([]))
    assert (empty_df.dtypes, empty_df.count()) == (baseline_df.dtypes, 0)


@pytest.mark.parametrize("name", OPERATORS)
def test_executed_plans_avoid_cross_joins_and_use_python_only_where_expected(
    corpus, name
):
    with recorded_plans() as plans:
        OPERATORS[name](
            corpus([generate_prose(1, 30), generate_prose(1, 31)])
        ).collect()
    plan_text = "".join(plans[None])
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    assert bool(re.search("Python|Arrow|Pandas|RDD", plan_text)) == (
        name in NUMPY_OPERATORS
    )
