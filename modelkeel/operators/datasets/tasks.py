"""Task-specific preprocessing for benchmark datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.answers import complete_program, extract_code_block
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.numbers import random_key
from modelkeel.functions.text import index_to_letter, strip
from modelkeel.operators.core.frames import with_columns_evaluated_once

UNANSWERABLE = "CANNOTANSWER"


def prepare_multiple_choice(records: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """Clean ``question`` and ``choices``, shuffle the choices, and remap the ``answer`` letter.

    Records are dropped unless they have a question, at most 26 choices with no nulls, and an answer
    letter that refers to one of the choices.
    """
    valid_records = records.filter(
        """question IS NOT NULL AND size(choices) <= 26 AND forall(choices, c -> c IS NOT NULL)
        AND length(answer) = 1 AND ascii(answer) - ascii('A') BETWEEN 0 AND size(choices) - 1"""
    )

    def with_random_sort_key(choice: Column, position: Column) -> Column:
        return F.struct(
            random_key(seed, key, position), _strip_section_tags(choice).alias("text")
        )

    shuffled = valid_records.select(
        key,
        _strip_section_tags(F.col("question")).alias("query"),
        _strip_section_tags(F.expr("get(choices, ascii(answer) - ascii('A'))")).alias(
            "answer_text"
        ),
        F.sort_array(F.transform("choices", with_random_sort_key))["text"].alias(
            "choices"
        ),
    )
    index = F.expr("int(array_position(choices, answer_text))")
    return shuffled.withColumns(
        {"answer_index": index, "answer_label": index_to_letter(index - 1)}
    )


def prepare_dialog_qa(records: DataFrame, key: str) -> DataFrame:
    """Use the last answerable turn as the question and earlier answerable turns as ``history``."""
    answerable_turns = (
        f"filter(turns, t -> t.question IS NOT NULL AND t.answer != '{UNANSWERABLE}')"
    )
    last_turn = "element_at(turns, -1)"
    alternatives = f"filter(coalesce({last_turn}.alternatives, array()), a -> a != '{UNANSWERABLE}')"
    previous_turns = (
        "transform(slice(turns, 1, size(turns) - 1), t -> array(t.question, t.answer))"
    )
    dialogs = with_columns_evaluated_once(
        records, turns=F.expr(answerable_turns)
    ).filter("size(turns) > 0")
    return dialogs.select(
        key,
        *alias_sql_exprs(
            question=f"{last_turn}.question",
            answers=f"array_append({alternatives}, {last_turn}.answer)",
            history=rf"array_join(flatten({previous_turns}), '\n')",
        ),
        "context",
    )


def prepare_code_predictions(
    predictions: DataFrame, tasks: DataFrame, key: str
) -> DataFrame:
    """Add the complete ``program`` and its test code, ``test_text``, to each ``prediction``.

    Each task has a ``question`` ending in a function header, an ``entry_point``, and tests in its
    ``answer`` column. No code is executed.
    """
    valid_tasks = tasks.select(key, "question", "entry_point", "answer").dropna()
    joined = predictions.withColumn("code", extract_code_block("prediction")).join(
        valid_tasks, key
    )
    return joined.select(
        *predictions.columns,
        complete_program("code", "question", "entry_point").alias("program"),
        F.format_string("\n%s\ncheck(%s)", "answer", "entry_point").alias("test_text"),
    )


def _strip_section_tags(text: Column) -> Column:
    """Remove bracketed section tags from how-to articles, replacing ``[title]`` with a period."""
    sentences = F.regexp_replace(strip(text), r" \[title\]", ". ")
    return F.regexp_replace(F.regexp_replace(sentences, r"\[[^\]\n]*\]", ""), "  ", " ")
