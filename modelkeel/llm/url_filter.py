"""Allow or block URLs using explicit rules and path templates learned from labels.

Each host's paths form a tree of segments. Variable segments become wildcards, sibling branches
whose labels do not differ significantly are merged, and a resulting template is blocked if its
smoothed bad-page rate is high. The tree is stored as a table of per-node counts, so large hosts are
distributed across tasks and the number of steps does not depend on path depth. The implementation
uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.columns import (
    ColumnOrName,
    as_column,
    collect_in_order,
    fill_null,
)
from modelkeel.llm.expressions import ascii_lower
from modelkeel.llm.rows import pack_row, unpack_row
from modelkeel.operators.core.joins import join_per_key
from modelkeel.workspace import materialize_as_parquet

WILDCARD = "*"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches hexadecimal identifiers and UUIDs containing a digit, and any other digit sequence.
_IDENTIFIER_PATTERN = (
    "(?<![0-9A-Za-z-])(?=[A-Fa-f-]*[0-9])[0-9A-Fa-f-]{8,}+(?![A-Za-z])|[0-9]+"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The concatenated host and path, such as ``example.org/news/``."""
        return self.host + self.path


class PathTemplateConfig(NamedTuple):
    """Settings for building and scoring path templates."""

    min_segment_urls: int = 5
    """Segments with fewer URLs than this, per host and depth, become wildcards."""
    critical_z: float = 2.58
    """Critical value of the two-proportion z-test used to compare bad-page rates."""
    prior: float = 0.1
    smoothing: float = 10.0
    """Pseudo-count that shrinks a template's rate toward its host's, and that toward ``prior``."""
    block_purity: float = 0.6
    """Templates with a smoothed bad-page rate at or above this threshold are blocked."""


def filter_urls(
    pages: DataFrame,
    is_bad: ColumnOrName,
    rules: Sequence[UrlRule] | DataFrame = (),
    config: PathTemplateConfig = PathTemplateConfig(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity``.

    ``is_bad`` is the page label, or null if unlabelled. The longest matching rule applies, and
    block rules win ties. If no rule matches, the template determines the verdict. The host is the
    ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``. Null URLs
    and URLs without ``://`` are evaluated with an empty host and path. Duplicate rows are counted
    separately. Without labels, every template's purity is ``prior``. Empty input returns no rows.
    Output columns overwrite input columns of the same name; all others pass through.

    Pass small rule sets as a list, and large blocklists as a DataFrame with the `UrlRule` fields.
    """
    host, path = (
        fill_null(F.regexp_extract(url_column, _HOST_AND_PATH_PATTERN, i), "")
        for i in (1, 2)
    )
    urls = pack_row(
        pages,
        host=ascii_lower(host),
        path=path,
        label=as_column(is_bad).cast("boolean"),
    )
    segments = F.array_remove(
        F.split(F.regexp_replace("path", _IDENTIFIER_PATTERN, WILDCARD), "/"), ""
    )
    urls = urls.withColumn("shape", F.array_join(segments, "/"))
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("bad"),
    )
    generalised_df = materialize_as_parquet(
        _generalise_rare_segments(materialize_as_parquet(shapes), config)
    )
    branches = materialize_as_parquet(
        _aggregate_totals(generalised_df, ["host", "branch"])
    )
    scored_df = _with_purity(
        materialize_as_parquet(_merge_similar_branches(branches, config)), config
    )
    templates = join_per_key(
        generalised_df.drop(*_COUNT_COLUMNS), scored_df, ["host", "branch"]
    )

    if isinstance(rules, DataFrame):
        urls = join_per_key(
            urls, _join_longest_rules(urls, rules), ["host", "path"], "left"
        )
    else:
        urls = urls.withColumn(
            "rule", _match_longest_rule(F.col("host"), F.col("path"), rules)
        )
    rule = F.col("rule")
    template_verdict = F.when(
        F.col("purity") >= config.block_purity, "block"
    ).otherwise("allow")
    return unpack_row(
        join_per_key(urls.drop("label"), templates, ["host", "shape"]),
        host="host",
        path="path",
        rule=rule["name"],
        verdict=F.coalesce(rule["verdict"], template_verdict),
        template=F.concat(F.lit("/"), "template"),
        purity="purity",
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r))
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _join_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` for each host and path with a match, using only equi-joins.

    Paths are truncated only to the prefix lengths used by their domains' rules, so each URL needs
    just a few lookups even if its host has a million rules.
    """
    prefix = fill_null("path", "").alias("prefix")
    domain_rules = materialize_as_parquet(
        rules.select("verdict", F.col("host").alias("domain"), prefix)
    )
    prefix_lengths = domain_rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    max_depth = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    name = F.concat("domain", "prefix").alias("name")
    longest_rule = F.max(
        F.struct(F.length(name), F.col("verdict") == "block", name, "verdict")
    )
    return (
        urls.select(
            "host", "path", F.explode(F.array_distinct(domains)).alias("domain")
        )
        .join(materialize_as_parquet(prefix_lengths), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(domain_rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(longest_rule.alias("rule"))
    )


def _aggregate_totals(
    df: DataFrame, keys: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_totals(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return join_per_key(df, _aggregate_totals(df, keys, prefix), keys)


def _segments(paths: DataFrame, path_column: str) -> DataFrame:
    """Explode paths into segments, keyed by hashes because hosts and paths can be very long."""
    return paths.select(
        F.xxhash64("host", path_column).alias("path_id"),
        F.xxhash64("host").alias("host"),
        *_COUNT_COLUMNS,
        path_column,
    ).select(
        "path_id",
        "host",
        *_COUNT_COLUMNS,
        F.posexplode(F.split(path_column, "/")).alias("depth", "segment"),
    )


def _mask_path_segments(
    paths: DataFrame, path_column: str, segments: DataFrame, is_wildcard: Column
) -> DataFrame:
    """Add ``rebuilt``: the path with segments matching ``is_wildcard`` replaced by wildcards."""
    segment = F.col("segment")
    masked = collect_in_order(
        F.when(is_wildcard & (segment != ""), WILDCARD).otherwise(segment), "depth"
    )
    rebuilt_df = segments.groupBy("path_id").agg(
        F.array_join(masked, "/").alias("rebuilt")
    )
    return paths.join(
        rebuilt_df, F.xxhash64("host", path_column) == F.col("path_id")
    ).drop("path_id")


def _generalise_rare_segments(
    shapes: DataFrame, config: PathTemplateConfig
) -> DataFrame:
    """Add ``branch``: the ``shape`` with rare segments, such as titles, replaced by wildcards."""
    counts_df = _with_totals(
        _segments(shapes, "shape"), ["host", "depth", "segment"], "segment_"
    )
    is_rare = F.col("segment_urls") < config.min_segment_urls
    return _mask_path_segments(shapes, "shape", counts_df, is_rare).withColumnRenamed(
        "rebuilt", "branch"
    )


def _merge_similar_branches(
    branches: DataFrame, config: PathTemplateConfig
) -> DataFrame:
    """Add ``template``: the ``branch`` with nodes similar to their siblings replaced by wildcards.

    Nodes can have similar aggregate bad-page rates but differ deeper in the tree, so a branch that
    differs significantly from its merged template is kept as a separate template.
    """
    path_window = Window.partitionBy("path_id").orderBy("depth")
    ancestor_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    parent = F.xxhash64(
        "host", F.bit_xor(F.xxhash64("depth", "segment")).over(ancestor_window)
    )
    segments = _segments(branches, "branch").withColumn("parent", parent)
    nodes = _with_totals(
        _with_totals(segments, ["parent", "segment"], "node_"), ["parent"], "all_"
    )
    is_similar = (F.col("node_urls") < F.col("all_urls")) & ~_differs_significantly(
        "node_", "all_", config
    )
    merged_df = _mask_path_segments(branches, "branch", nodes, is_similar)
    merged_df = _with_totals(merged_df, ["host", "rebuilt"], "all_")
    is_outlier = _differs_significantly("", "all_", config)
    template = F.when(is_outlier, F.col("branch")).otherwise(F.col("rebuilt"))
    return merged_df.select(
        "host", "branch", *_COUNT_COLUMNS, template.alias("template")
    )


def _differs_significantly(
    subset_prefix: str, total_prefix: str, config: PathTemplateConfig
) -> Column:
    """Test whether a subset's bad-page rate differs from that of the rest of its group.

    This is a two-proportion z-test rearranged to avoid division, so it is false for empty samples.
    """
    labelled, bad, all_labelled, all_bad = (
        F.col(prefix + name).cast("double")
        for prefix in (subset_prefix, total_prefix)
        for name in _COUNT_COLUMNS[1:]
    )
    scaled_diff = bad * all_labelled - labelled * all_bad
    scaled_variance = (
        labelled * (all_labelled - labelled) * all_bad * (all_labelled - all_bad)
    )
    return (
        scaled_diff * scaled_diff * all_labelled
        > config.critical_z**2 * scaled_variance
    )


def _with_purity(branches: DataFrame, config: PathTemplateConfig) -> DataFrame:
    def smooth_rate(prefix: str, prior: Column) -> Column:
        weight = config.smoothing
        return (F.col(f"{prefix}bad") + weight * prior) / (
            F.col(f"{prefix}labelled") + weight
        )

    counts_df = _with_totals(branches, ["host", "template"], "template_")
    counts_df = join_per_key(
        counts_df, _aggregate_totals(branches, ["host"], "host_"), ["host"]
    )
    purity = smooth_rate("template_", smooth_rate("host_", F.lit(config.prior)))
    return counts_df.select("host", "branch", "template", purity.alias("purity"))
