"""Approximate quantiles over frequency-weighted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
# The number of evenly spaced quantiles read from each sketch.
SUMMARY_POINTS = 500


def weighted_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's ``total_weight`` and a quantile of ``value_col`` per named probability.

    ``weight_col`` must hold positive counts. The result matches repeating each row by its weight,
    to within 0.3 percent rank error, without expanding any rows: rows of equal weight share one
    sketch, and only the summaries are weighted. Every quantile is a value present in the input.
    """
    midpoints = ", ".join(
        str((i + 0.5) / SUMMARY_POINTS) for i in range(SUMMARY_POINTS)
    )
    weight_groups = df.filter(F.isnotnull(value_col)).groupBy(*group_by, weight_col)
    summaries = weight_groups.agg(
        (F.count("*") * F.col(weight_col)).alias("mass"),
        F.percentile_approx(
            value_col, F.expr(f"array({midpoints})"), SKETCH_ACCURACY
        ).alias("points"),
    )
    points = summaries.select(
        *group_by, "mass", F.posexplode("points").alias("number", "point")
    )

    window = Window.partitionBy(*group_by)
    weight_sum = F.sum(F.col("mass").cast("double"))
    ranked = points.withColumn(
        "share", weight_sum.over(window.orderBy("point")) / weight_sum.over(window)
    )
    quantiles = [
        F.min(F.when(F.col("share") >= probability, F.col("point"))).alias(name)
        for name, probability in probabilities.items()
    ]
    total_weight = F.sum(F.when(F.col("number") == 0, F.col("mass"))).alias(
        "total_weight"
    )
    return ranked.groupBy(*group_by).agg(total_weight, *quantiles)
