"""Row-level queries that clean, label and enrich trips."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from fareloom.config import (
    FARE_CLASS,
    DISTANCE,
    FARE,
    MODEL_COLUMNS,
    PICKUP_TIME,
    PICKUP_ZONE,
    SOURCE_FILE,
    TRIP_ID,
)
from fareloom.functions import fares
from fareloom.models.features import VECTOR_COLUMN, assemble
from fareloom.operators import cleaning
from fareloom.operators.lookup import compute_join_coverage, join_lookup
from fareloom.operators.metrics import LABEL
from fareloom.operators.ranking import head, get_head_tail_candidates, tail
from fareloom.plans.quarantine import clean_with_quarantine
from fareloom.queries.sql import (
    CLEAN_SQL,
    COLUMNS_SQL,
    DISTANCE_SQL,
    FARE_SQL,
    FORMULA_SQL,
)
from fareloom.sources import files
from fareloom.sources.tables import load_table
from fareloom.workspace import create_scratch_folder

_KEYED_FEATURES_SQL = (
    "trip_id, trip_distance, passenger_count, pulocationid, dolocationid, payment_type"
)
_COMPLETE_SQL = f"""
{DISTANCE_SQL} IS NOT NULL AND passenger_count IS NOT NULL AND pulocationid IS NOT NULL
AND dolocationid IS NOT NULL AND payment_type IS NOT NULL AND {FARE_SQL} IS NOT NULL
"""
_POSITIVE_SQL = f"{FARE_SQL} > 0 AND {DISTANCE_SQL} > 0 AND passenger_count > 0"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each raw trip's key, features and fare, renaming the fare to ``label``."""
    trips = load_table(spark, data_dir, "trips")
    return cleaning.project(trips, [TRIP_ID, *MODEL_COLUMNS], {FARE: LABEL})


PROJECT_COLUMNS_SQL = f"SELECT {_KEYED_FEATURES_SQL}, fare_amount AS label FROM trips"


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop trips with a missing feature or fare, keeping all columns."""
    return cleaning.drop_missing(load_table(spark, data_dir, "trips"))


DROP_MISSING_SQL = f"SELECT * FROM trips WHERE {_COMPLETE_SQL}"


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to trips with a positive fare, distance and passenger count, keeping all columns."""
    return cleaning.keep_positive(load_table(spark, data_dir, "trips"))


KEEP_POSITIVE_SQL = f"SELECT * FROM trips WHERE {_POSITIVE_SQL}"


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table: the key, five features and fare of trips that pass cleaning."""
    return cleaning.clean(load_table(spark, data_dir, "trips"), keep=[TRIP_ID])


CLEAN_TRIPS_SQL = f"SELECT {_KEYED_FEATURES_SQL}, fare_amount FROM ({CLEAN_SQL})"


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips quarantined during cleaning, with all their rejection reasons."""
    scratch_dir = create_scratch_folder(spark, "cleaning")
    quarantined = clean_with_quarantine(
        load_table(spark, data_dir, "trips"),
        output=files.join_path(scratch_dir, "clean"),
        quarantine=files.join_path(scratch_dir, "quarantine"),
    )
    return quarantined.select(TRIP_ID, SOURCE_FILE, "stage", "reasons")


REJECTED_TRIPS_SQL = f"""
SELECT trip_id, source_file,
       CASE WHEN contains(reasons, 'missing') THEN 'incomplete' ELSE 'not_positive' END AS stage,
       reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN {DISTANCE_SQL} IS NULL THEN 'missing:trip_distance'
             WHEN trip_distance <= 0 THEN 'not_positive:trip_distance' END,
        CASE WHEN passenger_count IS NULL THEN 'missing:passenger_count'
             WHEN passenger_count <= 0 THEN 'not_positive:passenger_count' END,
        CASE WHEN pulocationid IS NULL THEN 'missing:pulocationid' END,
        CASE WHEN dolocationid IS NULL THEN 'missing:dolocationid' END,
        CASE WHEN payment_type IS NULL THEN 'missing:payment_type' END,
        CASE WHEN {FARE_SQL} IS NULL THEN 'missing:fare_amount'
             WHEN fare_amount <= 0 THEN 'not_positive:fare_amount' END) AS reasons
    FROM trips
)
WHERE reasons <> ''
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per file that pass the completeness check, the positivity check and both."""
    return cleaning.compute_cleaning_funnel(load_table(spark, data_dir, "trips"))


CLEANING_FUNNEL_SQL = f"""
SELECT source_file, count(*) AS n_raw, count(*) FILTER ({_COMPLETE_SQL}) AS n_complete,
       count(*) FILTER ({_POSITIVE_SQL}) AS n_positive,
       count(*) FILTER ({_COMPLETE_SQL} AND {_POSITIVE_SQL}) AS n_clean,
       n_clean / n_raw AS kept_share
FROM trips
GROUP BY source_file
"""


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and the mean fare for each combination of missing columns."""
    return cleaning.summarize_missing_patterns(load_table(spark, data_dir, "trips"))


MISSING_VALUE_PATTERNS_SQL = f"""
WITH gaps AS (
    SELECT id AS trip_id, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (SELECT trip_id AS id, COLUMNS(*)::VARCHAR FROM trips)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
         JOIN ({COLUMNS_SQL.format(table="trips")}) USING (column_name)
    WHERE cell IS NULL OR (data_type = 'double' AND cell IN ('nan', '-nan'))
    GROUP BY id
)
SELECT coalesce(names, '') AS missing_columns, count(*) AS n_trips,
       count(*) FILTER ({_COMPLETE_SQL} AND {_POSITIVE_SQL}) AS n_clean,
       avg({FARE_SQL}) AS mean_fare
FROM trips LEFT JOIN gaps USING (trip_id)
GROUP BY ALL
"""


def fare_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's adjusted fare per person from its fare, tip and passenger count."""
    return load_table(spark, data_dir, "trips").select(
        TRIP_ID, fares.fare_formula().alias("result")
    )


FARE_FORMULA_SQL = f"SELECT trip_id, {FORMULA_SQL} AS result FROM trips"


def fare_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw trip's fare as low, middle or high."""
    return load_table(spark, data_dir, "trips").select(
        TRIP_ID, FARE, fares.classify_fare().alias(FARE_CLASS)
    )


FARE_BAND_SQL = f"""
SELECT trip_id, fare_amount, ({FARE_SQL} >= 15)::INT + ({FARE_SQL} >= 40)::INT AS fare_class
FROM trips
"""


def join_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw trips to the zone lookup table on pickup zone."""
    trips = load_table(spark, data_dir, "trips").select(
        TRIP_ID, PICKUP_TIME, PICKUP_ZONE, DISTANCE, FARE
    )
    return join_lookup(trips, load_table(spark, data_dir, "zones"))


JOIN_PICKUP_ZONES_SQL = """
SELECT trip_id, pickup_ts, pulocationid, trip_distance, fare_amount, zones.*
FROM trips JOIN zones ON pulocationid = locationid
"""


def zone_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage per zone, flagging join keys that drop or duplicate trips."""
    return compute_join_coverage(
        load_table(spark, data_dir, "trips"), load_table(spark, data_dir, "zones")
    )


ZONE_JOIN_COVERAGE_SQL = """
SELECT zone_id, coalesce(t, 0) AS n_trips, coalesce(z, 0) AS n_lookup_rows,
       n_trips * n_lookup_rows AS n_joined,
       CASE WHEN z IS NULL THEN 'unmatched' WHEN t IS NULL THEN 'unused'
            WHEN z > 1 THEN 'multiplied' ELSE 'matched' END AS status
FROM (SELECT pulocationid AS zone_id, count(*) AS t FROM trips GROUP BY ALL)
FULL JOIN (
    SELECT locationid AS zone_id, count(*) AS z FROM zones WHERE locationid IS NOT NULL GROUP BY ALL
) USING (zone_id)
"""


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five raw and clean trips by ``trip_id``."""
    raw = cleaning.project(
        load_table(spark, data_dir, "trips"), [TRIP_ID, *MODEL_COLUMNS]
    )
    raw = get_head_tail_candidates(raw, TRIP_ID, cleaning.is_clean(raw))
    previews = [
        take(df, order_by=[TRIP_ID]).withColumns(
            {"stage": lit(stage), "side": lit(side)}
        )
        for stage, df in (("raw", raw), ("clean", cleaning.clean(raw, keep=[TRIP_ID])))
        for side, take in (("head", head), ("tail", tail))
    ]
    position = row_number().over(Window.partitionBy("stage", "side").orderBy(TRIP_ID))
    return reduce(DataFrame.unionByName, previews).select(
        "stage", "side", position.alias("position"), *raw.columns
    )


PREVIEW_TRIPS_SQL = f"""
WITH staged AS (
    SELECT 'raw' AS stage, {_KEYED_FEATURES_SQL}, fare_amount FROM trips
    UNION ALL
    SELECT 'clean', * FROM ({CLEAN_TRIPS_SQL})
),
ends AS (
    SELECT 'head' AS side, * FROM staged
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY trip_id) <= 5
    UNION ALL
    SELECT 'tail', * FROM staged
    QUALIFY row_number() OVER (PARTITION BY stage ORDER BY trip_id DESC) <= 5
)
SELECT stage, side,
       (row_number() OVER (PARTITION BY stage, side ORDER BY trip_id))::INT AS position,
       * EXCLUDE (stage, side)
FROM ends
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each clean trip's feature vector, with its regression and classification labels."""
    return assemble(clean_trips(spark, data_dir)).select(
        TRIP_ID,
        VECTOR_COLUMN,
        col(FARE).alias(LABEL),
        fares.classify_fare().alias(FARE_CLASS),
    )


ASSEMBLE_FEATURES_SQL = f"""
SELECT trip_id,
       [trip_distance, passenger_count, pulocationid, dolocationid, payment_type] AS features,
       fare_amount AS label, fare_class
FROM ({CLEAN_SQL})
"""
