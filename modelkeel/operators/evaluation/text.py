"""Metrics for generated text.

Input rows have a ``prediction`` and, unless noted otherwise, reference ``answers``: a string, an
array of strings, or a struct with such an array in its ``text`` field.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions import overlap
from modelkeel.functions.columns import (
    collect_in_order,
    alias_sql_exprs,
    make_model_udf,
)
from modelkeel.functions.text import words
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.core.ordering import top_per_group
from modelkeel.operators.evaluation.classification import with_precision_recall
from modelkeel.workspace import pin

ChatModel = Callable[[DataFrame], DataFrame]
"""Maps turns ``(conv_id, turn, role, text)`` to at most one ``(conv_id, reply)`` per conversation.

It takes a DataFrame because a conversation may not fit in a single row. See `make_chat_model`.
"""


def qa_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact match rate and mean word-overlap F1 per group."""
    scored = with_columns_evaluated_once(
        _filter_answerable(df), match=overlap.word_match_scores("prediction", "answers")
    )
    return scored.groupBy(*by).agg(
        *alias_sql_exprs(
            results="count(*)",
            exact_match="avg(int(match.exact_match))",
            f1="avg(match.f1)",
        )
    )


def rouge_scores(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Compute ROUGE-1, ROUGE-2 and ROUGE-L over the full texts of each row."""
    scored = with_columns_evaluated_once(
        _filter_answerable(df), rouge=overlap.rouge("prediction", "answers")
    )
    return scored.select(*passthrough_cols, "rouge.*")


def bleu_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute corpus-level BLEU-1 to BLEU-4 per group (Papineni et al. 2002).

    Scores include the brevity penalty and are not smoothed.
    """
    ngram_counts = with_columns_evaluated_once(
        _filter_answerable(df), n=overlap.bleu_counts("prediction", "answers")
    )
    precisions = {
        f"p{n}": f"try_divide(sum(n.matches[{n - 1}]), sum(greatest(n.length - {n - 1}, 0)))"
        for n in overlap.BLEU_ORDERS
    }
    lengths = {
        "prediction_length": "sum(n.length)",
        "reference_length": "sum(n.closest_length)",
    }
    brevity_penalty = (
        "least(1, exp(1 - try_divide(reference_length, prediction_length)))"
    )
    scores = {
        f"bleu_{n}": f"zeroifnull({brevity_penalty} * pow({' * '.join([*precisions][:n])}, 1 / {n}))"
        for n in overlap.BLEU_ORDERS
    }
    totals = ngram_counts.groupBy(*by).agg(*alias_sql_exprs(**lengths, **precisions))
    return totals.select(*by, *lengths, *alias_sql_exprs(**scores))


def perplexity(df: DataFrame, by: Sequence[str], logprobs_col: str) -> DataFrame:
    """Compute corpus and mean per-row perplexity for each group from natural-log probabilities."""
    logprob_sums = (
        with_columns_evaluated_once(df, logs=F.array_compact(logprobs_col))
        .filter("size(logs) > 0")
        .selectExpr(
            *by, "size(logs) AS n", "aggregate(logs, 0D, (a, b) -> a + b) AS total"
        )
    )
    return logprob_sums.groupBy(*by).agg(
        *alias_sql_exprs(
            results="count(*)",
            tokens="sum(n)",
            corpus_perplexity="exp(-sum(total) / sum(n))",
            mean_perplexity="avg(exp(-total / n))",
        )
    )


def pass_at_k(
    samples: DataFrame,
    by: Sequence[str],
    task_col: str,
    passed_col: str,
    ks: Sequence[int],
) -> DataFrame:
    """Estimate pass@k, the probability that at least one of ``k`` samples solves a task.

    Tasks with fewer than ``k`` samples are excluded. Uses the unbiased estimator of Chen et al.
    (2021), in product form to avoid overflow.
    """
    task_counts = (
        samples.dropna(subset=[task_col, passed_col])
        .groupBy(*by, task_col)
        .agg(F.count("*").alias("n"), F.count_if(~F.col(passed_col)).alias("failed"))
    )
    all_fail_prob = "aggregate(sequence(0, k - 1), 1D, (p, i) -> p * greatest(failed - i, 0) / (n - i))"
    return (
        task_counts.withColumn("k", F.explode(F.lit(list(ks))))
        .filter("n >= k")
        .groupBy(*by, "k")
        .agg(*alias_sql_exprs(tasks="count(*)", pass_rate=f"avg(1 - {all_fail_prob})"))
    )


def entity_scores(df: DataFrame, by: Sequence[str], truth: str) -> DataFrame:
    """Compute entity-level metrics from space-separated BIO tags.

    Metrics are reported per ``entity_type``, with the micro average under the type ``*``.
    """
    tagged = with_columns_evaluated_once(
        df, true_tags=words(truth), found_tags=words("prediction")
    )
    spans = with_columns_evaluated_once(
        tagged,
        truth=_extract_entities("true_tags"),
        found=_extract_entities("found_tags"),
    )
    unpivot_sql = """stack(3, 'truth', truth, 'found', found, 'both', array_intersect(truth, found))
        AS (side, entities)"""
    entities = (
        spans.selectExpr(*by, unpivot_sql)
        .withColumn("entity", F.explode("entities"))
        .withColumn("entity_type", F.substring_index("entity", " ", 1))
    )
    counts = entities.groupingSets(
        [[*by, "entity_type"], list(by)], *by, "entity_type"
    ).agg(
        *alias_sql_exprs(
            true_entities="count_if(side = 'truth')",
            predicted_entities="count_if(side = 'found')",
            correct="count_if(side = 'both')",
        )
    )
    labelled_counts = counts.fillna("*", "entity_type")
    return with_precision_recall(labelled_counts, "true_entities", "predicted_entities")


def chat_scores(turns: DataFrame, model: ChatModel) -> DataFrame:
    """Compute exact match and word-overlap F1 for each reply from `predict_held_out_replies`."""
    match_scores = overlap.word_match_scores(
        "prediction", "answers", ignore_articles=False
    )
    scored = with_columns_evaluated_once(
        predict_held_out_replies(turns, model), match=match_scores
    )
    return scored.select("conv_id", "truth_turn", "history_turns", "match.*")


def predict_held_out_replies(turns: DataFrame, model: ChatModel) -> DataFrame:
    """Hold out each conversation's last assistant turn as ``answers`` and predict it.

    The result has one row per conversation and can be passed to the other metrics in this module.
    """
    deduplicated_turns = pin(
        turns.filter(
            "turn IS NOT NULL AND text IS NOT NULL AND role IN ('user', 'assistant')"
        )
        .groupBy("conv_id", "turn", "role")
        .agg(F.min("text").alias("text"))
    )
    ground_truth = (
        deduplicated_turns.filter("role = 'assistant'")
        .groupBy("conv_id")
        .agg(*alias_sql_exprs(truth_turn="max(turn)", truth="max_by(text, turn)"))
    )
    history = join_per_key(deduplicated_turns, ground_truth.drop("truth"), ["conv_id"])
    history = history.filter("turn < truth_turn").drop("truth_turn")
    output_cols = alias_sql_exprs(
        history_turns="zeroifnull(count)",
        prediction="coalesce(reply, '')",
        answers="array(truth)",
    )
    return (
        ground_truth.join(history.groupBy("conv_id").count(), "conv_id", "left")
        .join(pin(model(history)), "conv_id", "left")
        .select("conv_id", "truth_turn", *output_cols)
    )


def make_chat_model(
    reply_fn: Callable[[list[dict]], str],
    context_turns: int | None = None,
    threads: int = 1,
) -> ChatModel:
    """Build a `ChatModel` from a function that maps a list of ``(role, text)`` turns to a reply.

    The function receives the full history by default. For models with a limited context window,
    set ``context_turns`` to pass only that many of the most recent turns.
    """

    def generate_replies(history: DataFrame) -> DataFrame:
        recent_turns = history
        if context_turns is not None:
            recent_turns = top_per_group(
                history, ["conv_id"], [F.desc("turn"), "role"], context_turns
            )
        is_reply = F.col("role") == "assistant"
        context = collect_in_order(F.struct("role", "text"), "turn", is_reply).alias(
            "context"
        )
        reply_udf = make_model_udf(reply_fn, "string", threads)
        contexts = recent_turns.groupBy("conv_id").agg(context)
        return contexts.select("conv_id", reply_udf("context").alias("reply"))

    return generate_replies


def _filter_answerable(df: DataFrame) -> DataFrame:
    answers_type = dict(df.dtypes)["answers"]
    raw_answers = F.col(
        "answers.text" if answers_type.startswith("struct") else "answers"
    )
    answers = F.array_compact(
        F.array(raw_answers) if answers_type == "string" else raw_answers
    )
    return df.withColumn("answers", answers).filter("size(answers) > 0")


def _extract_entities(tags_col: str) -> Column:
    """Extract entity spans from an array of BIO tags as ``type start end`` strings."""

    def continues_entity(index: str) -> str:
        previous_tag = f"get({tags_col}, {index} - 1)"
        return f"({previous_tag} RLIKE '^[BI]-' AND get({tags_col}, {index}) = 'I' || substr({previous_tag}, 2))"

    entity_indices = f"array_compact(transform({tags_col}, (tag, i) -> if(tag RLIKE '^[BI]-', i, NULL)))"
    starts = f"filter({entity_indices}, i -> {continues_entity('i')} IS NOT TRUE)"
    ends = f"filter({entity_indices}, i -> {continues_entity('i + 1')} IS NOT TRUE)"
    entity = f"concat_ws(' ', substr({tags_col}[start], 3), start, stop)"
    return F.expr(f"zip_with({starts}, {ends}, (start, stop) -> {entity})")
