"""Top-down hierarchical forecasting: forecast at a parent level and disaggregate to its series.

``levels`` lists the series key columns from top to bottom, and ``parent`` is a prefix of that list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import alias_sql_exprs
from modelkeel.operators.core.joins import join_per_key


def aggregate_parent_demand(demand: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Sum demand by parent and period."""
    return demand.groupBy(*parent, "period").agg(F.sum("demand").alias("demand"))


def compute_historical_proportions(
    demand: DataFrame, totals: DataFrame, levels: Sequence[str], parent: Sequence[str]
) -> DataFrame:
    """Compute each series' share of parent demand using both methods of Gross and Sohl (1990).

    ``mean_share`` is the average share over periods with nonzero parent demand, and ``total_share``
    is the share of the parent's total demand. Parents whose demand sums to zero are excluded.
    """
    parent_stats = totals.groupBy(*parent).agg(
        *alias_sql_exprs(active="count_if(demand != 0)", whole="sum(demand)")
    )
    series_stats = (
        demand.join(totals.withColumnRenamed("demand", "total"), [*parent, "period"])
        .groupBy(*levels)
        .agg(
            *alias_sql_exprs(
                shares="zeroifnull(sum(try_divide(demand, total)))", own="sum(demand)"
            )
        )
    )
    return join_per_key(
        series_stats, parent_stats.filter("whole != 0"), parent
    ).selectExpr(*levels, "shares / active AS mean_share", "own / whole AS total_share")


def allocate_top_down(
    forecasts: DataFrame,
    shares: DataFrame,
    levels: Sequence[str],
    parent: Sequence[str],
) -> DataFrame:
    """Allocate parent forecasts to their series and roll them up to every node of the hierarchy.

    ``level`` names the most granular key column a row is grouped by, or is ``total``.
    """
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    return (
        shares.join(forecasts, list(parent))
        .groupingSets(
            [[*levels[:n], "period"] for n in range(len(levels) + 1)], *levels, "period"
        )
        .agg(
            F.lit(["total", *levels])[depth].alias("level"),
            *alias_sql_exprs(
                forecast="sum(forecast * mean_share)",
                forecast_by_totals="sum(forecast * total_share)",
            ),
        )
        .select("level", *levels, "period", "forecast", "forecast_by_totals")
    )
