"""Descriptive statistics for trips, overall and by file, zone, route and borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from fareloom.config import DISTANCE, FARE, FEATURES, PICKUP_ZONE, SOURCE_FILE, TIP
from fareloom.functions.missing import nan_to_null
from fareloom.models.regressor import TREES_50
from fareloom.operators import file_stats, lookup, profile, zone_stats
from fareloom.operators.cleaning import clean
from fareloom.operators.layouts import union_monthly_tables
from fareloom.operators.means import compute_group_mean
from fareloom.operators.quantiles import (
    compute_distribution,
    compute_equal_frequency_cuts,
    compute_quantiles,
)
from fareloom.operators.spread import compute_correlations, sample_stddev
from fareloom.operators.stability import build_stability_report
from fareloom.plans.workload import build_scaling_report
from fareloom.queries.sql import (
    CELLS_SQL,
    CLEAN_SQL,
    DISTANCE_SQL,
    FARE_SQL,
    FORMULA_SQL,
    MATCHES_SQL,
    PROFILE_SQL,
)
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import load_table
from fareloom.workspace import create_scratch_folder

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips."""
    return profile.row_count(load_table(spark, data_dir, "trips"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM trips"


def join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the inner join of raw trips and zones."""
    return lookup.join_count(
        load_table(spark, data_dir, "trips"), load_table(spark, data_dir, "zones")
    )


JOIN_COUNT_SQL = (
    "SELECT count(*) AS n_joined FROM trips JOIN zones ON pulocationid = locationid"
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip column's position, name, type and non-null count, with the row count."""
    return profile.profile(load_table(spark, data_dir, "trips"))


TABLE_PROFILE_SQL = (
    f"SELECT * EXCLUDE (table_name) FROM ({PROFILE_SQL.format(table='trips')})"
)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each trip column, per file and overall."""
    return profile.profile_cardinality(
        load_table(spark, data_dir, "trips"), SOURCE_FILE
    )


def distance_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of raw trip distances."""
    return load_table(spark, data_dir, "trips").agg(
        count(nan_to_null(DISTANCE)).alias("n_values"),
        avg(nan_to_null(DISTANCE)).alias("mean_distance"),
        sample_stddev(DISTANCE).alias("distance_stddev"),
    )


DISTANCE_STDDEV_SQL = f"""
SELECT count({DISTANCE_SQL}) AS n_values, avg({DISTANCE_SQL}) AS mean_distance,
       stddev_samp({DISTANCE_SQL}) AS distance_stddev
FROM trips
"""


def mean_fare_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare of raw trips by passenger count, including the null group."""
    return compute_group_mean(load_table(spark, data_dir, "trips"))


MEAN_FARE_BY_PASSENGERS_SQL = f"""
SELECT passenger_count, count(*) AS n_trips, count({FARE_SQL}) AS n_fares,
       avg({FARE_SQL}) AS mean_fare_amount
FROM trips
GROUP BY passenger_count
"""


def group_mean_drop_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare of raw trips by passenger count, excluding the null group."""
    return compute_group_mean(load_table(spark, data_dir, "trips"), drop_null_keys=True)


GROUP_MEAN_DROP_NULL_SQL = (
    f"{MEAN_FARE_BY_PASSENGERS_SQL} HAVING passenger_count IS NOT NULL"
)


def cumulative_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative row count, mean fare and distance stddev in source file order."""
    return file_stats.compute_cumulative_stats(load_table(spark, data_dir, "trips"))


CUMULATIVE_MONTHLY_STATS_SQL = f"""
SELECT source_file, dense_rank() OVER so_far AS n_files, count(*) OVER so_far AS n_rows,
       avg({FARE_SQL}) OVER so_far AS mean_fare,
       stddev_samp({DISTANCE_SQL}) OVER so_far AS distance_stddev
FROM trips
WINDOW so_far AS (ORDER BY source_file)
QUALIFY trip_id = min(trip_id) OVER (PARTITION BY source_file)
"""


def monthly_workload_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results of the six workload queries in one row per source file."""
    trips = load_table(spark, data_dir, "trips")
    zones = load_table(spark, data_dir, "zones")
    return file_stats.compute_workload_stats(trips, zones, [SOURCE_FILE]).drop(
        "formula_sum"
    )


MONTHLY_WORKLOAD_RESULTS_SQL = f"""
SELECT source_file, count(*) AS n_rows, any_value(n_cells) AS n_values,
       avg({FORMULA_SQL}) AS mean_formula, stddev_samp({DISTANCE_SQL}) AS distance_stddev,
       avg({FARE_SQL}) AS mean_fare, sum({MATCHES_SQL})::BIGINT AS n_joined
FROM trips
JOIN (SELECT source_file, count(*) AS n_cells FROM ({CELLS_SQL.format(table="trips")}) GROUP BY ALL)
     USING (source_file)
GROUP BY source_file
"""


def workload_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark how the six workload queries scale with the number of consolidated months."""
    table = MonthlyTable(spark, create_scratch_folder(spark, "scaling"))
    source_dfs = [
        load_table(spark, data_dir, "trips"),
        load_table(spark, data_dir, "trips_legacy"),
    ]
    table.replace_files(union_monthly_tables(source_dfs))
    return build_scaling_report(table, load_table(spark, data_dir, "zones"))


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean fare and distance stddev of clean trips by pickup borough."""
    trips = clean(load_table(spark, data_dir, "trips"))
    return zone_stats.borough_summary(trips, load_table(spark, data_dir, "zones"))


BOROUGH_SUMMARY_SQL = f"""
SELECT borough, count(*) AS n_trips, avg(fare_amount) AS mean_fare,
       stddev_samp(trip_distance) AS distance_stddev
FROM ({CLEAN_SQL}) JOIN zones ON pulocationid = locationid
GROUP BY borough
"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean trip count, mean fare and mean distance by pickup and dropoff borough."""
    trips = clean(load_table(spark, data_dir, "trips"))
    return zone_stats.borough_flows(trips, load_table(spark, data_dir, "zones"))


BOROUGH_FLOWS_SQL = f"""
SELECT pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, count(*) AS n_trips,
       avg(fare_amount) AS mean_fare, avg(trip_distance) AS mean_distance
FROM ({CLEAN_SQL})
JOIN zones pickup ON pulocationid = pickup.locationid
JOIN zones dropoff ON dolocationid = dropoff.locationid
GROUP BY ALL
"""


def fare_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fare class distribution by pickup borough and payment type."""
    trips = clean(load_table(spark, data_dir, "trips"))
    return zone_stats.fare_band_distribution(
        trips, load_table(spark, data_dir, "zones")
    )


FARE_BAND_MIX_SQL = f"""
SELECT borough, payment_type, fare_class, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY borough, payment_type) AS share
FROM ({CLEAN_SQL}) JOIN zones ON pulocationid = locationid
GROUP BY borough, payment_type, fare_class
"""


def route_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean fare, distance stddev and mean adjusted fare per person by route."""
    return zone_stats.route_stats(
        clean(load_table(spark, data_dir, "trips"), keep=[TIP])
    )


ROUTE_FARE_STATS_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS n_trips, avg(fare_amount) AS mean_fare,
       stddev_samp(trip_distance) AS distance_stddev, avg({FORMULA_SQL}) AS mean_formula
FROM ({CLEAN_SQL})
GROUP BY ALL
"""


def feature_fare_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five features and the fare."""
    return compute_correlations(
        clean(load_table(spark, data_dir, "trips")), [*FEATURES, FARE]
    )


FEATURE_FARE_CORRELATIONS_SQL = f"WITH clean AS ({CLEAN_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_trips,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM clean
    """
    for position, a in enumerate(FEATURES, start=1)
    for b in (*FEATURES[position:], FARE)
)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup zone's median and upper fare quantiles, which are robust to outliers."""
    distribution = compute_distribution(
        clean(load_table(spark, data_dir, "trips")), PICKUP_ZONE, FARE
    )
    return compute_quantiles(
        distribution, PICKUP_ZONE, list(FARE_QUANTILES.values())
    ).select(
        PICKUP_ZONE,
        col("n_values").alias("n_trips"),
        *[
            col("quantiles")[index].alias(name)
            for index, name in enumerate(FARE_QUANTILES)
        ],
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, using the tree model's bin count."""
    bin_edges = compute_equal_frequency_cuts(
        clean(load_table(spark, data_dir, "trips")), FEATURES, TREES_50.bins
    )
    return bin_edges.withColumnRenamed("n_values", "n_trips")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and fare drift in each incoming file relative to the stored trips."""
    incoming = clean(load_table(spark, data_dir, "trips_incoming"), keep=[SOURCE_FILE])
    return build_stability_report(clean(load_table(spark, data_dir, "trips")), incoming)
