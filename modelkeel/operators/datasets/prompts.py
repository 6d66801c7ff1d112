"""Few-shot prompts. Both input rows and examples have ``text`` and ``completion`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InvalidInputError
from modelkeel.functions.columns import collect_in_order, alias_sql_exprs, pack_keys
from modelkeel.functions.numbers import random_key
from modelkeel.functions.text import index_to_letter
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import top_per_group, with_position
from modelkeel.workspace import pin, materialize_as_parquet


def message(role: str, content: Column) -> Column:
    """Build a ``(role, content)`` chat message struct."""
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def with_shots(
    df: DataFrame,
    pool_df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    num_shots: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``shots``: ``(id, text, completion)`` examples sampled from the row's pool.

    Sampling is without replacement and excludes examples with the same text as the row. The pool
    is indexed so that duplicate texts are contiguous, and each row samples indices outside its own
    text's range, so it is joined only to the selected examples.
    """
    shot = F.struct(F.col(id_col).alias("id"), "text", "completion").alias("shot")
    if num_shots == 0:
        empty_shots = F.array().cast(pool_df.select(F.array(shot)).schema[0].dataType)
        return df.withColumn("shots", empty_shots)
    join_key_cols = [
        pack_keys(group_cols).alias("pool"),
        F.sha2("text", 256).alias("hash"),
    ]
    examples_df = with_position(
        pool_df.select(*join_key_cols, shot), ["pool"], ["hash", "shot.id"]
    )
    text_ranges_df = examples_df.groupBy("pool", "hash").agg(
        *alias_sql_exprs(start="min(position)", copies="count(*)")
    )
    pool_sizes_df = examples_df.groupBy("pool").agg(F.max("group_size").alias("count"))
    sampling_df = df.select(
        id_col, *join_key_cols, random_key(seed, id_col).alias("lot")
    )
    sampling_df = join_per_key(sampling_df, pool_sizes_df, ["pool"], "left")
    sampling_df = join_per_key(sampling_df, text_ranges_df, ["pool", "hash"], "left")
    sampling_df = pin(
        sampling_df.withColumn(
            "eligible", F.expr("zeroifnull(count) - zeroifnull(copies)")
        )
    )
    if num_insufficient := sampling_df.filter(F.col("eligible") < num_shots).count():
        raise InvalidInputError(
            f"{num_insufficient} rows have fewer than {num_shots} examples to choose from."
        )
    # Sample without replacement: draw i picks an unused index by skipping those already selected.
    indices_sql = f"""aggregate(sequence(0, {num_shots - 1}), CAST(array() AS array<bigint>), (taken, i) ->
        array_append(taken, aggregate(sort_array(taken), pmod(xxhash64(lot, i), eligible - i),
            (number, used) -> number + if(number >= used, 1, 0))))"""
    positions_sql = f"transform({indices_sql}, number -> if(number >= start, number + copies, number))"
    shots_df = (
        sampling_df.select(
            id_col,
            "pool",
            F.posexplode(F.expr(positions_sql)).alias("turn", "position"),
        )
        .join(examples_df, ["pool", "position"])
        .groupBy(id_col)
        .agg(collect_in_order("shot", "turn").alias("shots"))
    )
    return df.join(shots_df, id_col)


def with_first_shots(
    df: DataFrame,
    pool_df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    num_shots: int,
) -> DataFrame:
    """Add the same ``shots`` to all rows of a pool: up to ``num_shots`` examples, lowest id first."""
    shot = F.struct(F.col(id_col).alias("id"), "text", "completion")
    first_examples_df = top_per_group(
        pool_df.withColumn("_pool", pack_keys(group_cols)),
        ["_pool"],
        [id_col],
        num_shots,
    )
    shots_df = materialize_as_parquet(
        first_examples_df.groupBy("_pool").agg(
            collect_in_order(shot, id_col).alias("shots")
        )
    )
    joined_df = df.withColumn("_pool", pack_keys(group_cols)).join(
        shots_df, "_pool", "left"
    )
    return joined_df.select(*df.columns, F.coalesce("shots", F.array()).alias("shots"))


def completion_prompt(prefix: str = "", separator: str = "\n\n") -> Column:
    """Concatenate the prefix, each shot with its completion and separator, and the row's text."""
    formatted_shots = F.transform(
        "shots", lambda s: F.concat(s["text"], s["completion"], F.lit(separator))
    )
    return F.concat(F.lit(prefix), F.array_join(formatted_shots, ""), "text")


def chat_prompt(system_prompt: str | None = None, prefix: str = "") -> Column:
    """Build chat messages: any system prompt, a user/assistant pair per shot, then the row's text.

    The prefix is prepended to the first user message.
    """
    shot_contents = F.flatten(
        F.transform("shots", lambda s: F.array(s["text"], s["completion"]))
    )

    def build_turn(content: Column, index: Column) -> Column:
        user_message = message(
            "user", F.concat(F.when(index == 0, prefix).otherwise(""), content)
        )
        return F.when(index % 2 == 0, user_message).otherwise(
            message("assistant", content)
        )

    turns = F.transform(F.array_append(shot_contents, F.col("text")), build_turn)
    return (
        F.concat(F.array(message("system", F.lit(system_prompt))), turns)
        if system_prompt
        else turns
    )


def multiple_choice_prompt(question_col: str, choices_col: str) -> Column:
    """Format the question, its lettered choices (``A. text``) and ``Answer:`` on separate lines."""
    choice_lines = F.transform(
        choices_col,
        lambda text, i: F.concat_ws("", index_to_letter(i), F.lit(". "), text),
    )
    return F.concat_ws("\n", question_col, choice_lines, F.lit("Answer:"))
