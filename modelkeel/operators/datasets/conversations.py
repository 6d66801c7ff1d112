"""Operators for chat records, where ``messages`` is an array of ``(role, content)`` structs."""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs, make_model_udf

logger = logging.getLogger(__name__)

Teacher = Callable[[list[dict]], str | None]
"""Returns the next assistant turn for a chat history. None or an ``OSError`` signals failure."""

# System prompts for `make_reasoning_teacher` that make the teacher model reason before answering.
CHAIN_OF_THOUGHT_PROMPT = """Work through the question in a few short steps before you answer it. Reply with \
one JSON object and nothing else, with your steps under "reason" and the result under "answer"."""
CHAIN_OF_DENSITY_PROMPT = """Summarise the text in four drafts of equal length, each holding facts that the \
one before it left out. Reply with one JSON list and nothing else, with an object per draft that \
has the draft under "answer"."""


def validate_conversations(df: DataFrame, multi_turn: bool = True) -> DataFrame:
    """Add ``message_count``, ``is_valid``, and the first error's ``reason`` and ``fault_index``.

    A valid conversation starts with a system message. If ``multi_turn``, complete user/assistant
    pairs must follow; otherwise, a single unanswered user message.
    """
    message_errors_sql = """transform(messages, (m, i) -> struct(i AS place, CASE
        WHEN i = 0 THEN NULL
        WHEN (m.role IN ('system', 'user', 'assistant')) IS NOT TRUE THEN 'bad_role'
        WHEN m.content IS NULL THEN 'no_content'
        WHEN m.role != if(i % 2 = 1, 'user', 'assistant') THEN 'wrong_turn' END AS reason))"""
    structure_error_sql = f"""CASE WHEN message_count = 0 THEN 'empty'
        WHEN message_count < {3 if multi_turn else 2} THEN 'too_short'
        WHEN message_count > 2 AND NOT {multi_turn} THEN 'too_long'
        WHEN messages[0].role IS DISTINCT FROM 'system' THEN 'no_system' END"""
    incomplete_pair_sql = (
        f"if({multi_turn} AND message_count % 2 = 0, 'incomplete_pair', NULL)"
    )
    counted_df = df.withColumn(
        "message_count", F.expr("zeroifnull(array_size(messages))")
    )
    checked_df = counted_df.select(
        "*",
        *alias_sql_exprs(
            _outline=structure_error_sql,
            _fault=f"get(filter({message_errors_sql}, f -> f.reason > ''), 0)",
        ),
    )
    reason_sql = f"coalesce(_outline, _fault.reason, {incomplete_pair_sql})"
    return checked_df.select(
        *counted_df.columns,
        *alias_sql_exprs(
            is_valid=f"{reason_sql} IS NULL",
            reason=reason_sql,
            fault_index="if(_outline IS NULL, _fault.place, NULL)",
        ),
    )


def teach(conversations: DataFrame, teacher: Teacher, threads: int = 1) -> DataFrame:
    """Add ``taught``: the messages with each assistant turn regenerated, or null if any failed.

    The teacher model receives its own earlier responses as context, so a conversation's turns are
    generated sequentially. A trailing user message also gets a response.
    """
    return_type = "array<struct<role: string, content: string>>"
    rewrite_udf = make_model_udf(
        partial(_rewrite_conversation, teacher), return_type, threads
    )
    return conversations.withColumn("taught", rewrite_udf("messages"))


def make_reasoning_teacher(
    teacher: Teacher,
    system_prompt: str = CHAIN_OF_THOUGHT_PROMPT,
    answer_key: str = "answer",
) -> Teacher:
    """Wrap a teacher so that it reasons in JSON but returns only the final answer for the student.

    ``system_prompt`` replaces the system message. The answer is the ``answer_key`` field of the
    response, or of the last object in a list of drafts. Any other response is treated as a failure.
    """

    def generate_answer(messages: list[dict]) -> str | None:
        response = teacher(
            [{"role": "system", "content": system_prompt}, *messages[1:]]
        )
        try:
            parsed = json.loads(response)
            answer = (parsed[-1] if isinstance(parsed, list) else parsed)[answer_key]
        except (ValueError, LookupError, TypeError):
            return None
        return (
            answer if answer is None or isinstance(answer, str) else json.dumps(answer)
        )

    return generate_answer


def _rewrite_conversation(teacher: Teacher, messages: list[dict]) -> list[dict] | None:
    if messages[-1]["role"] == "user":
        messages = [*messages, {"role": "assistant", "content": None}]
    rewritten = []
    for message in messages:
        content = message["content"]
        if message["role"] == "assistant":
            try:
                content = teacher(list(rewritten))
            except OSError as error:
                logger.warning("The teacher could not be reached: %r", error)
                return None
        if content is None:
            return None
        rewritten.append({"role": message["role"], "content": content})
    return rewritten
