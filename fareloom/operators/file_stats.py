"""Summary statistics for the raw trips in each monthly file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from fareloom.config import DISTANCE, FARE, PICKUP_ZONE, SOURCE_FILE
from fareloom.functions.fares import fare_formula
from fareloom.functions.missing import nan_to_null
from fareloom.operators.lookup import with_match_count
from fareloom.operators.profile import count_non_null_cells
from fareloom.operators.spread import (
    squared_deviation_increment,
    moments,
    sample_stddev,
    stddev_from_squares,
)


def compute_workload_stats(
    trips: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the table-level aggregates of the six queries in one scan, overall or per group.

    Also supports streaming input, with one state row per group.
    """
    measures_df = trips.select(
        *by,
        col(PICKUP_ZONE).alias("zone"),
        count_non_null_cells(trips).alias("cells"),
        fare_formula().alias("formula"),
        col(DISTANCE).alias("distance"),
        nan_to_null(FARE).alias("fare"),
    )
    return (
        with_match_count(measures_df, zones, "zone")
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            coalesce(F.sum("cells"), lit(0)).alias("n_values"),
            F.sum("formula").alias("formula_sum"),
            avg("formula").alias("mean_formula"),
            sample_stddev("distance").alias("distance_stddev"),
            avg("fare").alias("mean_fare"),
            coalesce(F.sum("n_matches"), lit(0)).alias("n_joined"),
        )
    )


def compute_cumulative_stats(trips: DataFrame) -> DataFrame:
    """Compute the cumulative row count, mean fare and distance standard deviation in file order.

    The running statistics are merged from per-file aggregates, so the trips are scanned once.
    """
    per_file_df = trips.groupBy(SOURCE_FILE).agg(
        count("*").alias("n"),
        count(nan_to_null(FARE)).alias("n_fares"),
        F.sum(nan_to_null(FARE)).alias("fares"),
        moments(DISTANCE).alias("distances"),
    )
    window = Window.orderBy(SOURCE_FILE)
    sum_squares = F.sum("squares").over(window)
    n_distances = F.sum("distances.n").over(window)
    return per_file_df.withColumn(
        "squares", squared_deviation_increment(col("distances"), window)
    ).select(
        SOURCE_FILE,
        count("*").over(window).alias("n_files"),
        F.sum("n").over(window).alias("n_rows"),
        try_divide(F.sum("fares").over(window), F.sum("n_fares").over(window)).alias(
            "mean_fare"
        ),
        stddev_from_squares(sum_squares, n_distances).alias("distance_stddev"),
    )
