"""Run the streaming jobs over all available files and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fareloom.config import FARE, PASSENGERS, SOURCE_FILE, TRIP_ID
from fareloom.functions.missing import nan_to_null
from fareloom.queries.sql import (
    CELLS_SQL,
    CLEAN_SQL,
    DISTANCE_SQL,
    FARE_SQL,
    FORMULA_SQL,
    MATCHES_SQL,
    MONTHLY_ROWS_SQL,
    PASSENGERS_SQL,
    RULE_OF_THUMB_SQL,
)
from fareloom.queries.statistics import MEAN_FARE_BY_PASSENGERS_SQL
from fareloom.sources.tables import load_table, table_location
from fareloom.streaming import jobs
from fareloom.streaming.sinks import Output
from fareloom.streaming.sources import read_stream
from fareloom.workspace import create_scratch_folder


def stream_consolidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream current and legacy-schema trips into one table and return totals per monthly file."""
    source_paths = [
        table_location(data_dir, "trips"),
        table_location(data_dir, "trips_legacy"),
    ]
    table = jobs.consolidate_landing(spark, source_paths, _create_scratch_output(spark))
    return table.groupBy(SOURCE_FILE).agg(
        count("*").alias("n_rows"),
        count(TRIP_ID).alias("n_trip_ids"),
        F.sum(nan_to_null(PASSENGERS)).alias("passenger_sum"),
        F.sum(nan_to_null(FARE)).alias("fare_sum"),
    )


STREAM_CONSOLIDATE_FILES_SQL = f"""
SELECT source_file, count(*) AS n_rows, count(trip_id) AS n_trip_ids,
       sum({PASSENGERS_SQL}) AS passenger_sum, sum({FARE_SQL}) AS fare_sum
FROM ({MONTHLY_ROWS_SQL})
GROUP BY source_file
"""


def stream_clean_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip stream and add the pickup zone, fare class and adjusted fare per person."""
    trips = _read_table_stream(spark, data_dir, "trips")
    zones = load_table(spark, data_dir, "zones")
    return jobs.clean_and_enrich(trips, zones, _create_scratch_output(spark)).finish()


STREAM_CLEAN_ENRICH_SQL = f"""
SELECT trip_id, borough, zone_name, fare_amount, fare_class, {FORMULA_SQL} AS result
FROM ({CLEAN_SQL}) JOIN zones ON pulocationid = locationid
"""


def stream_mean_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean fare by passenger count."""
    return jobs.mean_fares(
        _read_table_stream(spark, data_dir, "trips"), _create_scratch_output(spark)
    ).finish()


STREAM_MEAN_FARE_SQL = MEAN_FARE_BY_PASSENGERS_SQL


def stream_workload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the table-wide aggregates of the six workload queries."""
    trips = _read_table_stream(spark, data_dir, "trips")
    zones = load_table(spark, data_dir, "zones")
    return jobs.workload_totals(trips, zones, _create_scratch_output(spark)).finish()


STREAM_WORKLOAD_TOTALS_SQL = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM ({CELLS_SQL.format(table="trips")})) AS n_values,
       sum({FORMULA_SQL}) AS formula_sum, stddev_samp({DISTANCE_SQL}) AS distance_stddev,
       coalesce(sum({MATCHES_SQL}), 0)::BIGINT AS n_joined
FROM trips
"""


def stream_hourly_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip counts and mean fares per pickup zone, updating them for late data."""
    return jobs.hourly_zone_fares(
        _read_table_stream(spark, data_dir, "trips"), _create_scratch_output(spark)
    ).finish()


STREAM_HOURLY_ZONE_FARES_SQL = f"""
SELECT date_trunc('hour', pickup_ts) AS hour_start, pulocationid, count(*) AS n_trips,
       avg(fare_amount) AS mean_fare
FROM ({CLEAN_SQL})
WHERE pickup_ts IS NOT NULL
GROUP BY ALL
"""


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the heuristic baseline's MAE, RMSE and accuracy by pickup date."""
    return jobs.daily_errors(
        _read_table_stream(spark, data_dir, "trips"), _create_scratch_output(spark)
    ).finish()


STREAM_ERROR_MONITOR_SQL = f"""
SELECT pickup_ts::DATE AS pickup_date, count(*) AS n_trips, avg(abs_error) AS mae,
       sqrt(avg(abs_error ** 2)) AS rmse, avg((fare_class = predicted_class)::INT) AS accuracy
FROM ({RULE_OF_THUMB_SQL})
GROUP BY ALL
"""


def stream_score_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for incoming trips with a regressor trained on the stored trips."""
    incoming = _read_table_stream(spark, data_dir, "trips_incoming")
    history = load_table(spark, data_dir, "trips")
    return jobs.score_fares(incoming, history, _create_scratch_output(spark)).finish()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_location(data_dir, name))


def _create_scratch_output(spark: SparkSession) -> Output:
    return Output(create_scratch_folder(spark, "stream"))
