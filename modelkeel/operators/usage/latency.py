"""Latency and throughput of a scoring run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, as_column, alias_sql_exprs
from modelkeel.functions.numbers import is_finite
from modelkeel.operators.core.frames import stack
from modelkeel.operators.core.quantiles import exact_quantiles
from modelkeel.workspace import pin


def latency_per_unit(
    timings: DataFrame,
    units: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = (50, 90, 99),
    concurrent: bool = True,
) -> DataFrame:
    """Compute latency (ms per unit) and throughput (units per second) per group and ``unit``.

    ``timings`` must have ``start_s``, ``end_s`` and ``batch_size``; a batch's duration is divided
    evenly among its rows. ``units`` maps unit names, such as tokens, to count columns, and only
    rows with a positive count contribute to a unit. Throughput is based on wall-clock time if
    requests were ``concurrent``, and on the sum of their latencies otherwise.
    """
    latency_df = pin(
        timings.filter(is_finite("start_s") & is_finite("end_s")).select(
            *by,
            "start_s",
            "end_s",
            F.expr("(end_s - start_s) * 1000 / greatest(batch_size, 1) AS latency_ms"),
            F.struct(
                *(as_column(c).cast("bigint").alias(u) for u, c in units.items())
            ).alias("n"),
        )
    )
    unit_counts = {unit: F.col("n")[unit] for unit in units}
    unpivoted_df = stack(
        latency_df, latency_df.columns[:-1], unit_counts, "unit", "units"
    ).filter("units > 0")
    seconds_expr = (
        "max(end_s) - min(start_s)" if concurrent else "sum(latency_ms) / 1000"
    )
    summary_aggs = alias_sql_exprs(
        results="count(*)",
        avg_ms="avg(latency_ms / units)",
        per_second=f"if({seconds_expr} > 0, sum(units) / ({seconds_expr}), NULL)",
    )
    quantiles = {f"p{p}_ms": p / 100 for p in percentiles}
    summary_df = exact_quantiles(
        unpivoted_df,
        [*by, "unit"],
        F.expr("latency_ms / units"),
        quantiles,
        summary_aggs,
    )
    return summary_df.select(*by, "unit", "results", "avg_ms", *quantiles, "per_second")
