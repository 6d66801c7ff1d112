"""Jobs that prepare and validate fine-tuning data."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.functions.text import Tokenizer, words
from modelkeel.operators.core.frames import run_concurrently, union_all
from modelkeel.operators.core.guards import (
    count_matching,
    require_rows,
    require_success_ratio,
)
from modelkeel.operators.datasets.conversations import (
    CHAIN_OF_THOUGHT_PROMPT,
    Teacher,
    make_reasoning_teacher,
    teach,
    validate_conversations,
)
from modelkeel.operators.datasets.examples import (
    PAD_TOKEN,
    assign_class_ids,
    classification_examples,
    build_generation_examples,
)
from modelkeel.operators.datasets.prompts import message
from modelkeel.operators.datasets.records import drop_empty_rows
from modelkeel.operators.datasets.sampling import with_subset
from modelkeel.sources.journal import run_with_journal
from modelkeel.sources.records import write_records
from modelkeel.sources.tables import store, write_jsonl
from modelkeel.workspace import pin

logger = logging.getLogger(__name__)

HOLDOUT_SPLITS = ("validation", "test")
MIN_CONVERSATIONS = 65


def prepare_finetune_data(
    train_df: DataFrame,
    output: str,
    text: str,
    target: str,
    order: str,
    length: int,
    by: Sequence[str] = (),
    supplied: Mapping[str, DataFrame] | None = None,
    tokenize: Tokenizer = words,
    pad_token: str | int = PAD_TOKEN,
) -> DataFrame:
    """Write fixed-length examples, partitioned by subset.

    ``supplied`` may contain ``validation`` and ``test`` sets. Missing sets are split off the end
    of each ``by`` group of the training data: 80/10/10 if both are missing, 80/20 if one is.
    """
    supplied = supplied or {}
    if not set(supplied) <= set(HOLDOUT_SPLITS):
        raise InvalidInputError(
            f"Only {' and '.join(HOLDOUT_SPLITS)} sets can be supplied."
        )

    def select_valid_rows(df: DataFrame, subset: str) -> DataFrame:
        non_empty = drop_empty_rows(df, [text, target]).select(order, *by, text, target)
        return require_rows(non_empty, f"the {subset} set")

    missing_subsets = [subset for subset in HOLDOUT_SPLITS if subset not in supplied]
    dfs = [
        with_subset(select_valid_rows(train_df, "train"), by, order, missing_subsets)
    ]
    for subset, df in supplied.items():
        dfs.append(select_valid_rows(df, subset).withColumn("subset", F.lit(subset)))
    examples = pin(
        build_generation_examples(
            union_all(dfs), text, target, length, tokenize, pad_token
        )
    )
    write_records(examples, output, [*by, order], ["subset"])
    return examples


def prepare_classification_data(
    df: DataFrame,
    output: str,
    text: str,
    label: str,
    length: int,
    tokenize: Tokenizer = words,
    pad_token: str | int = PAD_TOKEN,
) -> DataFrame:
    """Write the ``classes`` of the ``train`` split and fixed-length ``examples`` for every split.

    Labels absent from the training split cannot be learned. Their examples are kept with a null
    ``class_id`` so that evaluation counts them as misclassified.
    """
    non_empty = drop_empty_rows(df, ["split", text, label])
    train_df = require_rows(non_empty.filter("split = 'train'"), "the training split")
    classes = store(assign_class_ids(train_df, label), f"{output}/classes")
    label_encoded = non_empty.join(classes, label, "left").select(
        *df.columns, "class_id"
    )
    examples = classification_examples(label_encoded, text, length, tokenize, pad_token)
    write_jsonl(examples, f"{output}/examples", ["split"])
    return examples


def check_conversations(
    records: DataFrame,
    output: str,
    multi_turn: bool = True,
    minimum: int = MIN_CONVERSATIONS,
) -> DataFrame:
    """Validate chats and write counts to ``splits``, flagging splits with too few valid records."""
    validated = validate_conversations(records, multi_turn)
    counts = validated.groupBy("split").agg(
        *alias_sql_exprs(records="count(*)", valid="count_if(is_valid)")
    )
    counts = pin(counts.withColumn("too_small", F.col("valid") < minimum))
    write_jsonl(counts, f"{output}/splits")
    if num_too_small := counts.filter("too_small").count():
        logger.warning(
            "%d splits have under %d valid records; see %s.",
            num_too_small,
            minimum,
            output,
        )
    return validated


def distill_conversations(
    records: DataFrame,
    output: str,
    teacher: Teacher,
    key: str,
    multi_turn: bool = True,
    min_success: float = 0.7,
    threads: int = 1,
) -> DataFrame:
    """Regenerate the assistant turns of valid chats with a teacher model; write them by ``split``.

    If ``multi_turn`` is false, each chat is a single unanswered question for the teacher. Invalid
    chats and chats with a failed turn are written to ``rejected`` with a reason. Reruns call the
    teacher only for new and previously failed chats.
    """
    validated = validate_conversations(records, multi_turn)
    valid_df = validated.filter("is_valid").select(key, "split", "messages")
    call_teacher = partial(teach, teacher=teacher, threads=threads)
    responses = run_with_journal(
        valid_df, call_teacher, f"{output}/journal", redo=F.isnull("taught")
    )
    failed = responses.filter("taught IS NULL").withColumn(
        "reason", F.lit("teacher_failed")
    )
    rejected = union_all([validated.filter("NOT is_valid"), failed]).select(
        key, "split", "reason"
    )
    counts, _ = run_concurrently(
        records.sparkSession,
        partial(count_matching, responses, F.isnotnull("taught")),
        partial(write_jsonl, rejected, f"{output}/rejected"),
    )
    require_success_ratio(*counts, min_success, "valid conversations")
    distilled = responses.filter("taught IS NOT NULL").select(
        key,
        "split",
        *alias_sql_exprs(messages="taught", teacher_turns="int(size(taught) DIV 2)"),
    )
    write_records(distilled, f"{output}/splits", [key], ["split"])
    return distilled


def distill_answers(
    questions: DataFrame,
    output: str,
    teacher: Teacher,
    key: str,
    system_prompt: str,
    instruction: str = CHAIN_OF_THOUGHT_PROMPT,
    threads: int = 1,
) -> DataFrame:
    """Convert each non-empty ``question`` into a chat answered by a reasoning teacher model.

    The teacher is prompted with ``instruction``. The student's training data uses
    ``system_prompt`` and includes only the final answer, without the reasoning.
    """
    messages = F.array(
        message("system", F.lit(system_prompt)), message("user", F.col("question"))
    )
    chats = drop_empty_rows(questions, ["question"]).withColumn("messages", messages)
    reasoning_teacher = make_reasoning_teacher(teacher, instruction)
    return distill_conversations(
        chats, output, reasoning_teacher, key, multi_turn=False, threads=threads
    )
