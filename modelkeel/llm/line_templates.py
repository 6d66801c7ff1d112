"""Remove boilerplate lines that recur across documents, using log template mining.

Lines are grouped by a fixed-depth parse tree (He et al. 2017): the first level is the token count,
the next levels are the leading tokens, and obvious variable tokens are masked as wildcards. The
tree is never materialized; its leaves are grouping keys. The paper's parser merges lines
sequentially, whereas this one counts tokens by position within each leaf, so templates are
independent of row order and skewed leaves are distributed across tasks.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import fill_null
from modelkeel.functions.text import words
from modelkeel.llm.expressions import split_lines, places, remove_lines
from modelkeel.llm.rows import ROW_KEY_COLUMNS, keyed, unpack_row
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.joins import broadcast_if_small, join_per_key
from modelkeel.workspace import materialize_as_parquet

WILDCARD = "<*>"

# Matches numbers, dates, identifiers, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


class TemplateTree(NamedTuple):
    """Line parsing settings and thresholds for recurring templates."""

    min_documents: int = 5
    """Minimum number of documents with a matching line for a template to count as recurring."""
    leading_tokens: int = 2
    similarity: float = 0.6
    min_agreeing_tokens: int = 4
    """Lines of a template must match on both the ``similarity`` fraction and this number of tokens,
    or on all tokens. Short lines may meet only the fraction, rounded down, but their template is
    then considered *trivial*."""
    min_tokens: int = 3
    min_literal_tokens: int = 2
    min_slight_documents: int = 25
    """Additional document threshold for trivial templates, which are more likely to recur by chance.
    Templates below ``min_tokens``, or below ``min_literal_tokens`` when wildcards and variable
    tokens are excluded, are also trivial."""


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match a recurring template and add ``n_removed_lines``.

    Other lines are preserved in order, byte for byte. A text becomes empty if all its lines are
    removed, and null texts stay null. Rows with the same id (null-safe) and text count as one
    document, and a line repeated within a document counts once. All non-blank lines are counted;
    a line with only variable tokens matches only lines with the same tokens. An existing
    ``n_removed_lines`` column is overwritten; all others pass through. Empty input returns no rows.
    """
    rows = keyed(docs, id_column, text_column)
    lines, recurring_ids, _ = _parse_templates(rows, tree)
    lines_to_remove = (
        lines.join(
            broadcast_if_small(recurring_ids.select("template_id")),
            "template_id",
            "left_semi",
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set("number").alias("removed"))
    )
    return unpack_row(
        join_per_key(rows.drop("text"), lines_to_remove, ROW_KEY_COLUMNS, "left"),
        **{text_column: remove_lines(F.col("row")[text_column], "removed")},
        n_removed_lines=fill_null(F.array_size("removed"), 0).cast("long"),
    )


def recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``template`` that `drop_template_lines` removes, with its ``documents`` count."""
    _, recurring_ids, templates = _parse_templates(
        keyed(docs, id_column, text_column), tree
    )
    distinct_templates = templates.select("template_id", "template").distinct()
    matched_templates = distinct_templates.join(recurring_ids, "template_id")
    return matched_templates.groupBy("template").agg(
        F.max("documents").alias("documents")
    )


def _parse_templates(
    rows: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return lines with their ``template_id``, the recurring ids, and each shape's ``template``."""
    candidates = materialize_as_parquet(_get_candidate_lines(rows, tree))
    candidates = candidates.withColumn("shape_id", F.xxhash64("shape"))
    shapes = candidates.groupBy("shape_id", "leaf", "shape").agg(
        _count_distinct_documents()
    )
    templates = materialize_as_parquet(
        _infer_templates(materialize_as_parquet(shapes), tree)
    )
    lines = candidates.join(templates, "shape_id").select(
        *ROW_KEY_COLUMNS, "number", "template_id", "needed"
    )
    lines = materialize_as_parquet(lines)
    template_counts = lines.groupBy("template_id", "needed").agg(
        _count_distinct_documents()
    )
    return lines, template_counts.filter("documents >= needed"), templates


def _count_distinct_documents() -> Column:
    return F.count_distinct(F.xxhash64(*ROW_KEY_COLUMNS)).alias("documents")


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _get_candidate_lines(rows: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the masked ``shape`` of each line whose leaf meets the ``min_documents`` threshold."""
    num_tokens = F.size("tokens")
    leaf_path = [
        num_tokens,
        *(_mask_token(F.get("tokens", level)) for level in range(tree.leading_tokens)),
    ]
    lines = rows.select(
        *ROW_KEY_COLUMNS, F.posexplode(split_lines("text")).alias("number", "line")
    )
    # Masking makes lines with only variable tokens indistinguishable, so each gets its own leaf.
    unmasked_line = F.when(
        F.forall("tokens", lambda t: t.rlike(_VARIABLE_TOKEN_PATTERN)),
        F.array_join("tokens", " "),
    )
    lines_with_leaf = (
        with_columns_evaluated_once(lines, tokens=words("line"))
        .filter(num_tokens > 0)
        .withColumn("leaf", F.xxhash64(*leaf_path, unmasked_line))
    )
    frequent_leaves = (
        lines_with_leaf.groupBy("leaf")
        .agg(_count_distinct_documents())
        .filter(F.col("documents") >= tree.min_documents)
    )
    shape = F.coalesce(
        unmasked_line, F.array_join(F.transform("tokens", _mask_token), " ")
    )
    return lines_with_leaf.join(
        broadcast_if_small(frequent_leaves.select("leaf")), "leaf", "left_semi"
    ).select(*ROW_KEY_COLUMNS, "number", "leaf", shape.alias("shape"))


def _infer_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer the ``template`` and its document threshold (``needed``) for each eligible shape.

    A token's *support* is its frequency at that position within the leaf. A line's *core* is its
    top k tokens by support, where k is the number required to match. A token is a variable field
    if its support is at most half the core's minimum, or is below ``min_documents``.

    If a template is trivial, the original shape is also counted; if it is all wildcards, only the
    original shape is. Short lines get an additional candidate template based on a smaller core.
    """
    exploded_tokens = F.posexplode(F.split("shape", " ")).alias("position", "token")
    slots = shapes.select("*", exploded_tokens).select(
        "shape_id",
        "documents",
        "position",
        F.xxhash64("leaf", "position", "token").alias("slot"),
    )
    frequent_slots = (
        slots.groupBy("slot")
        .agg(F.sum("documents").alias("support"))
        .filter(F.col("support") >= tree.min_documents)
    )
    fields_by_support = F.sort_array(
        F.collect_list(F.struct("support", "position")), asc=False
    )
    shapes_with_support = (
        slots.join(materialize_as_parquet(frequent_slots), "slot")
        .groupBy("shape_id")
        .agg(fields_by_support.alias("fields"))
        .join(shapes, "shape_id")
    )
    tokens, general_template, loose_template = map(
        F.col, ("tokens", "general", "loose")
    )
    match_threshold = F.size(tokens) * tree.similarity
    core_size = F.greatest(F.ceil(match_threshold), F.lit(tree.min_agreeing_tokens))
    loose_core_size = F.greatest(
        F.floor(match_threshold), F.lit(max(tree.leading_tokens, 1))
    )
    masked_shapes = with_columns_evaluated_once(
        with_columns_evaluated_once(shapes_with_support, tokens=F.split("shape", " ")),
        general=_mask_variable_fields(core_size),
        loose=F.when(
            match_threshold < tree.min_agreeing_tokens,
            _mask_variable_fields(loose_core_size),
        ),
    )
    strict_templates = (
        F.when(general_template.isNull(), F.array())
        .when(_literal_count(general_template) == 0, F.array(tokens))
        .when(
            _is_trivial_template(general_template, tree),
            F.array_distinct(F.array(general_template, tokens)),
        )
        .otherwise(F.array(general_template))
    )
    min_trivial_documents = max(tree.min_documents, tree.min_slight_documents)

    def make_candidate(template: Column, is_trivial: Column) -> Column:
        required_documents = F.when(is_trivial, min_trivial_documents).otherwise(
            tree.min_documents
        )
        return F.struct(
            F.array_join(template, " ").alias("template"),
            required_documents.alias("needed"),
        )

    strict_candidates = F.transform(
        strict_templates,
        lambda template: make_candidate(template, _is_trivial_template(template, tree)),
    )
    loose_candidate = F.when(
        _literal_count(loose_template) >= tree.min_literal_tokens,
        make_candidate(loose_template, F.lit(True)),
    )
    templates = masked_shapes.select(
        "shape_id",
        F.inline(F.array_compact(F.array_append(strict_candidates, loose_candidate))),
    )
    return templates.withColumn("template_id", F.xxhash64("template", "needed"))


def _mask_variable_fields(core_size: Column) -> Column:
    """Mask variable fields in ``tokens``; return null if too few tokens have enough support."""
    tokens = F.col("tokens")
    num_tokens = F.size("tokens")
    min_core_support = F.get(
        "fields", (F.least(core_size, num_tokens) - 1).cast("int")
    )["support"]
    literal_positions = F.filter(
        "fields", lambda field: 2 * field["support"] > min_core_support
    )["position"]

    def make_entries(positions: Column, token: Callable[[Column], Column]) -> Column:
        return F.transform(
            positions, lambda n: F.struct(n.alias("n"), token(n).alias("token"))
        )

    literal_entries = make_entries(literal_positions, lambda n: tokens[n])
    wildcard_entries = make_entries(
        F.array_except(places(num_tokens), literal_positions), lambda _: F.lit(WILDCARD)
    )
    return F.when(
        min_core_support.isNotNull(),
        F.sort_array(F.concat(literal_entries, wildcard_entries))["token"],
    )


def _literal_count(template: Column) -> Column:
    return F.size(F.filter(template, lambda token: _mask_token(token) != WILDCARD))


def _is_trivial_template(template: Column, tree: TemplateTree) -> Column:
    is_short = F.size(template) < tree.min_tokens
    return is_short | (_literal_count(template) < tree.min_literal_tokens)
