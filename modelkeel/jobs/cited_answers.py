"""Jobs for retrieval-augmented generation (RAG) and evaluating answers against cited context."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import all_of, make_model_udf, alias_columns
from modelkeel.functions.overlap import word_match_scores
from modelkeel.functions.text import has_text
from modelkeel.jobs.indexing import EMBEDDING_BATCH
from modelkeel.operators.core.frames import (
    run_concurrently,
    with_columns_evaluated_once,
)
from modelkeel.operators.core.guards import require_columns
from modelkeel.operators.core.joins import join_per_key
from modelkeel.operators.datasets.prompts import message
from modelkeel.operators.judging import ratings
from modelkeel.operators.retrieval import hashed_search, search
from modelkeel.operators.retrieval.chunks import Embedder, embedding_of
from modelkeel.sources.filesystem import Folder
from modelkeel.sources.journal import run_with_journal
from modelkeel.sources.tables import store
from modelkeel.workspace import pin

CITED_METRICS = ("groundedness", "relevance", "retrieval")


def answer_questions(
    chunks: DataFrame,
    questions: DataFrame,
    output: str,
    embedder: Embedder,
    model: Callable[[list[dict]], str | None],
    key: str,
    folder: str | None = None,
    k: int = 3,
    threads: int = 1,
) -> DataFrame:
    """Embed chunks into ``index`` and answer each question from its top ``k`` with a chat model.

    ``key`` must be unique. If ``folder`` names a column, each question searches only documents
    under that folder using a hash index. Otherwise it searches all documents by k-means cluster.
    ``answers`` contains each non-blank question with its ``chunk_ids``, ``cosines``, ``context``
    and ``answer``. Responses are journaled, so reruns send only prompts that changed or received
    no response.
    """
    require_columns(questions, filter(None, [key, "question", folder]), "the questions")
    queries = questions.filter(F.col("question").rlike(r"\S")).drop("context", "answer")
    chunks_with_ids = chunks.withColumn("id", F.concat_ws("#", "source", "chunk_no"))
    embed = partial(embedding_of, embedder=embedder, batch_size=EMBEDDING_BATCH)
    index, queries = run_concurrently(
        questions.sparkSession,
        lambda: store(
            chunks_with_ids.withColumn("vector", embed("content")), f"{output}/index"
        ),
        lambda: pin(
            queries.withColumns({"query_id": F.col(key), "vector": embed("question")})
        ),
    )
    ranked_chunks = _find_nearest_chunks(queries, index, folder, k).withColumnRenamed(
        "cosine", "score"
    )
    ranked_chunks = ranked_chunks.join(
        index.selectExpr("id AS passage_id", "content", "url"), "passage_id"
    )
    queries_with_context = search.build_context(
        queries.drop("vector"), ranked_chunks, source="url"
    )
    prompt = F.concat_ws("\n\n", F.nullif("context", F.lit("")), "question")
    response = make_model_udf(model, "string", threads)(
        F.array(message("user", prompt))
    )
    answers = run_with_journal(
        queries_with_context.withColumnsRenamed(
            {"passage_ids": "chunk_ids", "scores": "cosines"}
        ),
        lambda df: df.withColumn("answer", response),
        f"{output}/journal",
        redo=F.isnull("answer"),
    )
    return store(
        answers if key == "query_id" else answers.drop("query_id"), f"{output}/answers"
    )


def evaluate_cited_answers(
    answers: DataFrame,
    output: str,
    judge: ratings.Judge,
    passthrough_cols: Sequence[str],
    threads: int = 1,
) -> DataFrame:
    """Judge each ``question`` and ``answer`` as a conversation, with ``context`` as the citation.

    The judge receives ``{"messages": [...]}``, each with ``role``, ``content`` and ``citations``.
    Rows missing a question, answer or context are dropped. Answers with a ``ground_truth`` also get
    exact match and word-level F1 scores. Writes per-row ``scores`` and averages in ``means.json``.
    """
    text_cols = ["question", "answer", "context"]
    require_columns(answers, [*passthrough_cols, *text_cols], "the answers")
    ground_truth = (
        F.col("ground_truth") if "ground_truth" in answers.columns else F.lit("")
    )
    valid_answers = answers.filter(all_of(map(has_text, text_cols)))
    messages = F.array(
        message("user", F.col("question")).withField("citations", F.array()),
        message("assistant", F.col("answer")).withField(
            "citations", F.array("context")
        ),
    )
    judge_udf = make_model_udf(
        lambda turns: tuple(
            judge(metric, {"messages": turns}) for metric in CITED_METRICS
        ),
        ", ".join(f"{metric} string" for metric in CITED_METRICS),
        threads,
    )
    judged_answers = run_with_journal(
        valid_answers.select(
            *passthrough_cols, *text_cols, ground_truth.alias("ground_truth")
        ),
        lambda df: df.withColumn("replies", judge_udf(messages)),
        f"{output}/journal",
        redo=ratings.has_missing_reply(CITED_METRICS),
    )
    match_scores = word_match_scores(
        "answer", F.array("ground_truth"), ignore_articles=False
    )
    metric_exprs = {
        "groundedness": ratings.parse_rating("replies.groundedness"),
        "relevance": ratings.parse_rating("replies.relevance"),
        "retrieval_score": ratings.parse_retrieval_score("replies.retrieval"),
        "exact_match": "match.exact_match",
        "f1": "match.f1",
    }
    scored_answers = with_columns_evaluated_once(
        judged_answers, match=F.when(has_text("ground_truth"), match_scores)
    )
    scores = store(
        scored_answers.select(*passthrough_cols, *alias_columns(metric_exprs)),
        f"{output}/scores",
    )
    means = scores.agg(
        *(F.avg(F.col(name).cast("double")).alias(name) for name in metric_exprs)
    )
    Folder(answers.sparkSession, output).write_json(
        "means.json", means.first().asDict()
    )
    return scores


def _find_nearest_chunks(
    questions: DataFrame, index: DataFrame, folder: str | None, k: int
) -> DataFrame:
    if folder is None:
        return search.approximate_search(
            questions.selectExpr("query_id AS id", "vector"), index, k
        )
    queries = questions.select(
        F.col("query_id").alias("id"), "vector", F.col(folder).alias("folder")
    )
    ancestor_folders_sql = "transform(split(source, '/'), (name, depth) -> substring_index(source, '/', depth))"
    passages = index.withColumn(
        "folder", F.explode(F.array_remove(F.expr(ancestor_folders_sql), ""))
    )
    candidate_passages = join_per_key(
        passages, queries.select("folder").distinct(), ["folder"], "left_semi"
    )
    hash_index = hashed_search.build_index(
        pin(candidate_passages.select(queries.columns)), ["folder"]
    )
    return hashed_search.search_index(queries, hash_index, k, ["folder"])
