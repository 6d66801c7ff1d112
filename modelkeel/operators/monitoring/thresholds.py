"""Metric names and threshold breach rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import is_true

WASSERSTEIN = "NormalizedWassersteinDistance"
JENSEN_SHANNON = "JensenShannonDistance"
POPULATION_STABILITY = "PopulationStabilityIndex"
KOLMOGOROV_SMIRNOV = "TwoSampleKolmogorovSmirnovTest"
CHI_SQUARED = "PearsonsChiSquaredTest"
RANKING_AGREEMENT = "NormalizedDiscountedCumulativeGain"
PASS_RATE = "PassRate"
AVERAGE_SCORE = "AverageScore"

HIGHER_IS_BETTER = (
    KOLMOGOROV_SMIRNOV,
    CHI_SQUARED,
    RANKING_AGREEMENT,
    PASS_RATE,
    AVERAGE_SCORE,
    "Accuracy",
    "Precision",
    "Recall",
)
"""Metrics that breach strictly below their threshold; all others breach strictly above it.

The two statistical tests report p-values.
"""


def with_breaches(metrics: DataFrame) -> DataFrame:
    """Add a ``breached`` flag based on ``metric_name``, ``metric_value`` and ``threshold_value``.

    The flag is false if the value or threshold is null, NaN or non-numeric.
    """
    value, threshold = (
        F.nanvl(F.col(name).try_cast("double"), F.lit(None))
        for name in ("metric_value", "threshold_value")
    )
    is_higher_better = F.col("metric_name").isin(*HIGHER_IS_BETTER)
    breached = F.when(is_higher_better, value < threshold).otherwise(value > threshold)
    return metrics.withColumn("breached", is_true(breached))
