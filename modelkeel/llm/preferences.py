"""Format chosen and rejected conversations as examples for preference training.

The common prefix of each pair is rendered once as the prompt. The remaining turns on each side
form its completion, with a character-level loss mask.
The implementation uses only built-in DataFrame functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import all_of, is_true, alias_columns, fill_null
from modelkeel.operators.core.frames import union_all, with_columns_evaluated_once
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.workspace import materialize_as_parquet

SIDES = ("chosen", "rejected")

_TURN_SORT_COLUMNS = ("turn", "role", "text_hash")


class ChatTemplate(NamedTuple):
    """Turn format: ``start + role + after_role + text + end + after_end``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
    pair_column: str = "conv_id",
) -> DataFrame:
    """Build one training example per pair of chosen and rejected conversations.

    Both inputs need ``pair_column``, ``turn``, ``role`` and ``text``. The output contains:

    - ``prompt``: the first ``n_shared_turns`` turns, whose role and text match on both sides.
    - ``chosen``, ``rejected``: the remaining turns of each side.
    - ``chosen_mask``, ``rejected_mask``: one span per completion turn with a trained role, covering
      its text and end marker as 0-based code point offsets ``start`` to ``end`` (exclusive).
    - ``usable``: whether both completions have a trainable turn; the same for all parts of a pair.
    - ``part``: 0 unless a side exceeds ``turns_per_part`` turns. Such pairs are never collected
      into one row; concatenate the texts of their rows in ``part`` order.

    Turn numbers are only used for sorting; they may have gaps and differ between sides. Null text
    becomes empty, a null role becomes ``unknown``, null turn numbers sort first, and null ids form
    one pair. Identical rows are deduplicated; ties on turn number are broken by role, then text
    hash. Identical conversations have empty completions, and an unmatched conversation has an empty
    prompt. Markers inside a role or text are escaped with a space after their first character to
    prevent turn injection. Other columns are ignored regardless of name, and two empty inputs give
    empty output.
    """
    turns_df = union_all(
        df.select(
            F.col(pair_column).alias("pair"),
            F.lit(side).alias("side"),
            "turn",
            fill_null("role", "unknown").alias("role"),
            fill_null("text", "").alias("text"),
        )
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    ).withColumn("text_hash", F.xxhash64("text"))
    short_df, long_df = _split_pairs_by_length(turns_df, turns_per_part)
    parts_df = _collect_turns(short_df.unionByName(long_df), "text")
    parts_df = join_per_key(
        parts_df, _find_divergence_points(long_df, template), ["pair"], "left"
    )
    prefix_length = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        _common_prefix_length("text")
    )
    parts_df = with_columns_evaluated_once(parts_df, shared=prefix_length)

    completions = {
        side: F.slice(side, F.col("shared") + 1, F.size(side)) for side in SIDES
    }
    examples_df = parts_df.select(
        F.col("pair").alias(pair_column),
        "part",
        F.col("shared").alias("n_shared_turns"),
        _render_turns(F.slice("chosen", 1, F.col("shared")), template).alias("prompt"),
        *(
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        "usable",
    )
    has_masks = F.least(*(F.size(f"{side}_mask") for side in SIDES)) > 0
    return examples_df.withColumn("usable", F.coalesce("usable", has_masks))


def _split_pairs_by_length(
    turns_df: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Separate turns of single-part pairs from potentially multi-part ones, adding ``part``."""
    join_key = F.struct("pair").alias("key")
    turn_counts_df = turns_df.groupBy(join_key, "side").count()
    long_keys_df = broadcast_if_small(
        turn_counts_df.filter(F.col("count") > turns_per_part).select("key")
    )
    short_df, long_df = (
        turns_df.select("*", join_key).join(long_keys_df, "key", join_type).drop("key")
        for join_type in ("left_anti", "left_semi")
    )
    part = F.expr(f"position DIV {turns_per_part} AS part")
    numbered_df = _with_positions(long_df.distinct()).select(*turns_df.columns, part)
    return short_df.withColumn("part", F.lit(0).cast("long")), numbered_df


def _with_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its side, range partitioning so no task gets every turn."""
    side_keys = ["pair", "side"]
    partitioned_df = turns_df.repartitionByRange(
        *side_keys, *_TURN_SORT_COLUMNS
    ).withColumn("block", F.spark_partition_id())
    partitioned_df = materialize_as_parquet(partitioned_df)
    running_count = F.sum("count").over(Window.partitionBy(*side_keys).orderBy("block"))
    offsets_df = (
        partitioned_df.groupBy(*side_keys, "block")
        .count()
        .withColumn("start", running_count - F.col("count"))
    )
    local_position = (
        F.row_number().over(
            Window.partitionBy(*side_keys, "block").orderBy(*_TURN_SORT_COLUMNS)
        )
        - 1
    )
    joined_df = join_per_key(
        partitioned_df.withColumn("position", local_position),
        offsets_df,
        [*side_keys, "block"],
    )
    return joined_df.withColumn("position", F.col("start") + F.col("position"))


def _collect_turns(turns_df: DataFrame, *fields: str) -> DataFrame:
    """Collect each side's distinct turns into a sorted array per pair and part."""
    turn = F.struct(*_TURN_SORT_COLUMNS, *fields)
    turn_sets = (F.collect_set(F.when(F.col("side") == side, turn)) for side in SIDES)
    turns_by_side = dict(zip(SIDES, map(F.sort_array, turn_sets), strict=True))
    return turns_df.groupBy("pair", "part").agg(*alias_columns(turns_by_side))


def _common_prefix_length(content_field: str) -> Column:
    def turns_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left[content_field].eqNullSafe(
            right[content_field]
        )

    matches = F.array_append(F.zip_with(*SIDES, turns_match), False)
    return (F.array_position(matches, False) - 1).cast("int")


def _find_divergence_points(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute ``fork`` (first differing part) and ``usable`` for multi-part pairs by text hash."""
    prefix_length = F.col("shared")
    divergence_part = F.min(
        F.when(prefix_length < F.greatest(*map(F.size, SIDES)), F.col("part"))
    )

    def has_trained_role(turns: Column) -> Column:
        return F.exists(turns, lambda turn: turn["role"].isin(*template.trained_roles))

    def has_trainable_completion(side: str) -> Column:
        in_completion = F.bool_or(
            has_trained_role(F.slice(side, prefix_length + 1, F.size(side)))
        )
        last_trained_part = F.max(F.when(has_trained_role(F.col(side)), F.col("part")))
        return in_completion | is_true(last_trained_part > divergence_part)

    return broadcast_if_small(
        _collect_turns(turns_df)
        .withColumn("shared", _common_prefix_length("text_hash"))
        .groupBy("pair")
        .agg(
            *alias_columns(
                {
                    "fork": divergence_part,
                    "usable": all_of(map(has_trainable_completion, SIDES)),
                    "parts": F.count("*"),
                }
            )
        )
        .filter("parts > 1")
        .drop("parts")
    )


def _render_header_and_body(
    turn: Column, template: ChatTemplate
) -> tuple[Column, Column]:
    """Render a turn's header and body (text plus end marker), escaping embedded markers."""
    role, text = turn["role"], turn["text"]
    for marker in (template.start, template.end):
        if len(marker.strip()) > 1:
            escaped = F.lit(f"{marker[0]} {marker[1:]}")
            role, text = (
                F.replace(value, F.lit(marker), escaped) for value in (role, text)
            )
    header = F.concat(F.lit(template.start), role, F.lit(template.after_role))
    return header, F.concat(text, F.lit(template.end))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    rendered = F.transform(
        turns,
        lambda turn: F.concat(
            *_render_header_and_body(turn, template), F.lit(template.after_end)
        ),
    )
    return F.array_join(rendered, "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header_length, body_length = map(
            F.length, _render_header_and_body(turn, template)
        )
        start = acc["offset"] + header_length
        span = F.struct(start.alias("start"), (start + body_length).alias("end"))
        is_trained = turn["role"].isin(*template.trained_roles)
        spans = F.when(is_trained, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return make_state(start + body_length + len(template.after_end), spans)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(turns, make_state(F.lit(0), empty_spans), accumulate_spans)[
        "spans"
    ]
