"""Deterministic approximate quantiles with bounded rank error.

Fares come in cents and distances in hundredths of a mile, so counting rows per value reduces scan
output more than a sketch of the same precision would, and it benefits from codegen. Unlike
``percentile_approx``, it never sends one sketch per input split to a skewed group's single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from fareloom.functions.columns import array_sql, column, double_sql, quoted
from fareloom.functions.missing import is_present_sql

# A group's distinct values are compressed in many salt buckets, then again in fewer. The bucket
# counts are fixed because they determine which values are merged.
SALT_BUCKETS = (4096, 64)

# The rank error over n values is less than n / RESOLUTION.
RESOLUTION = 2000


def compute_distribution(
    df: DataFrame,
    by: str,
    value_col: str,
    resolution: int = RESOLUTION,
    lanes: Sequence[int] = SALT_BUCKETS,
) -> DataFrame:
    """Summarize each group's non-missing values as weighted points drawn from its observed values.

    Each point has its ``value``, ``weight`` and inclusive cumulative weight (``running``), plus the
    group's ``total`` weight and ``n_points``. ``lanes`` gives the number of salt buckets per
    compression level. Each level splits every bucket into enough equal-weight bins to meet its
    error budget, and merges each bin into its minimum value. With the defaults, no window partition
    after the first level holds more than 256,000 points, regardless of the group's cardinality.
    """
    points_df = (
        df.filter(is_present_sql(df, value_col))
        .groupBy(by, column(value_col).alias("value"))
        .agg(count("*").alias("weight"))
        .withColumn("lane", xxhash64("value"))
    )
    partition_sql = f"PARTITION BY {quoted(by)}"
    cdf_sql = f"sum(weight) OVER ({partition_sql}, lane ORDER BY value) / sum(weight) OVER ({partition_sql}, lane)"
    for n_buckets in lanes:
        points_df = (
            points_df.withColumn("lane", pmod("lane", lit(n_buckets)))
            .withColumn("step", expr(f"ceil({cdf_sql} * {resolution * len(lanes)})"))
            .groupBy(by, "lane", "step")
            .agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
        )
    return points_df.selectExpr(
        quoted(by),
        "value",
        "weight",
        f"sum(weight) OVER ({partition_sql} ORDER BY value) AS running",
        f"sum(weight) OVER ({partition_sql}) AS total",
        f"count(*) OVER ({partition_sql}) AS n_points",
    )


def compute_quantiles(
    points_df: DataFrame, by: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``n_values`` and a ``quantiles`` array per group from :func:`compute_distribution`."""
    quantiles_sql = array_sql(
        f"min(if(running >= total * {double_sql(p)}, value, NULL))"
        for p in probabilities
    )
    return points_df.groupBy(by).agg(
        F.max("total").alias("n_values"), expr(quantiles_sql).alias("quantiles")
    )


def feature_distributions(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run :func:`compute_distribution` on several columns in one scan, keyed by ``feature``."""
    numeric_df = df.selectExpr(
        *[f"double({name}) AS {name}" for name in map(quoted, features)]
    )
    return compute_distribution(
        numeric_df.unpivot([], None, "feature", "value"), "feature", "value"
    )


def compute_equal_frequency_cuts(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Return ``n_bins - 1`` equal-frequency cut points per feature, keeping duplicates."""
    probabilities = [index / n_bins for index in range(1, n_bins)]
    quantiles_df = compute_quantiles(
        feature_distributions(df, features), "feature", probabilities
    )
    cuts_df = quantiles_df.selectExpr(
        "*", "posexplode(quantiles) AS (index, cut_value)"
    )
    return cuts_df.selectExpr("feature", "index + 1 AS cut_no", "n_values", "cut_value")


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return the lower edges of up to ``max_bins`` bins for each feature.

    A low-cardinality feature gets one bin per value. Otherwise bins are roughly equal-frequency,
    and each value is assigned by its midpoint rank, so a very frequent value gets its own bin.
    """
    return bin_edges_from_distributions(
        feature_distributions(df, features), features, max_bins
    )


def bin_edges_from_distributions(
    points_df: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Like :func:`compute_bin_edges`, but reuse :func:`feature_distributions` output."""
    midpoint_sql = "(running - weight / 2) / total"
    bin_id = expr(
        f"if(n_points <= {max_bins}, value, floor({midpoint_sql} * {max_bins}))"
    )
    lower_edges_df = points_df.groupBy("feature", bin_id).agg(F.min("value"))
    edges: dict[str, list[float]] = {name: [] for name in features}
    for name, _, value in lower_edges_df.collect():
        if math.isfinite(value):
            edges[name].append(value)
    return {name: sorted(values) for name, values in edges.items()}
