"""Ingest incoming batches, update stored tables and export data."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.config import (
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    PASSENGERS,
    PAYMENT,
    PICKUP_TIME,
    PICKUP_ZONE,
    SOURCE_FILE,
    TIP,
    TRIP_ID,
    ZONE_ID,
)
from fareloom.operators import audits
from fareloom.operators.layouts import (
    build_schema_drift_report,
    union_monthly_tables,
    union_all,
)
from fareloom.operators.lookup import (
    broadcast_if_small,
    diff_lookup_versions,
    count_trips_per_lookup_row,
)
from fareloom.operators.means import compute_mean_state
from fareloom.plans import fare_summary
from fareloom.plans.quarantine import validate_zone_lines, conform_legacy
from fareloom.queries.sql import (
    AFTER_REISSUE_SQL,
    CLEAN_SQL,
    FARE_SQL,
    MONTHLY_ROWS_SQL,
    PASSENGERS_SQL,
    PROFILE_SQL,
    without_nan_sql,
)
from fareloom.sources import files
from fareloom.sources.csv import read_csv, write_csv
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import load_table
from fareloom.sources.zone_csv import parse_zone_lines
from fareloom.workspace import create_scratch_folder, materialize_as_parquet

TRIP_TABLES = ("trips", "trips_legacy", "trips_incoming")


def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the zone lookup's raw CSV lines into typed rows with a validation status."""
    return validate_zone_lines(
        load_table(spark, data_dir, "zone_lines"),
        create_scratch_folder(spark, "bad-lines"),
    )


READ_ZONE_CSV_SQL = """
WITH split AS (
    SELECT line_no, '("(?:[^"]|"")*"|[^",]*)' AS f,
           '^' || concat_ws(',', f, f, f, f) || '$' AS shape,
           regexp_matches(line_text, shape) AS shaped,
           [nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN [regexp_extract(line_text, shape, 1), regexp_extract(line_text, shape, 2),
                        regexp_extract(line_text, shape, 3), regexp_extract(line_text, shape, 4)]
           ] AS fields
    FROM zone_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_lines) AND line_text <> ''
)
SELECT line_no,
       CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
            THEN try_cast(fields[1] AS BIGINT) END AS locationid,
       fields[2] AS borough, fields[3] AS zone_name, fields[4] AS service_zone,
       CASE WHEN NOT shaped THEN 'bad_shape'
            WHEN locationid IS NULL AND trim(fields[1], ' ') <> '' THEN 'bad_key'
            ELSE 'ok' END AS status
FROM split
"""


def csv_lookup_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips that join to each valid line of the CSV lookup."""
    lines = read_zone_csv(spark, data_dir).select("line_no", ZONE_ID, "borough")
    counts = count_trips_per_lookup_row(load_table(spark, data_dir, "trips"), lines)
    return counts.select(*lines.columns, "n_trips")


CSV_LOOKUP_TRIP_COUNTS_SQL = f"""
SELECT line_no, locationid, borough, count(*) AS n_trips
FROM ({READ_ZONE_CSV_SQL}) JOIN trips ON pulocationid = locationid
GROUP BY ALL
"""


def lookup_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the zone lookup against its new CSV version and count the affected trips per zone."""
    new_zones = parse_zone_lines(load_table(spark, data_dir, "zone_lines"))
    return diff_lookup_versions(
        load_table(spark, data_dir, "trips"),
        load_table(spark, data_dir, "zones"),
        new_zones,
    )


LOOKUP_EDITION_CHANGES_SQL = f"""
WITH edition AS (SELECT locationid, borough, zone_name, service_zone FROM ({READ_ZONE_CSV_SQL})),
changed AS (
    SELECT DISTINCT locationid AS zone_id
    FROM ((FROM zones EXCEPT ALL FROM edition) UNION ALL (FROM edition EXCEPT ALL FROM zones))
    WHERE locationid IS NOT NULL
),
counted AS (
    SELECT zone_id, (SELECT count(*) FROM zones WHERE locationid = zone_id) AS n_old_rows,
           (SELECT count(*) FROM edition WHERE locationid = zone_id) AS n_new_rows,
           (SELECT count(*) FROM trips WHERE pulocationid = zone_id) AS n_trips
    FROM changed
)
SELECT *, n_trips * (n_new_rows - n_old_rows) AS joined_change,
       CASE 0 WHEN n_old_rows THEN 'added' WHEN n_new_rows THEN 'removed' ELSE 'changed' END
           AS status
FROM counted
"""


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three trip tables by column name into a merged schema."""
    return union_all([load_table(spark, data_dir, name) for name in TRIP_TABLES])


UNION_BY_NAME_SQL = " UNION ALL BY NAME ".join(
    f"SELECT * FROM {name}" for name in TRIP_TABLES
)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip table's schema with the merged schema and report non-null counts."""
    return build_schema_drift_report(
        {name: load_table(spark, data_dir, name) for name in TRIP_TABLES}
    )


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH own AS ({" UNION ALL ".join(PROFILE_SQL.format(table=name) for name in TRIP_TABLES)}),
united AS (
    SELECT column_name,
           arg_max(data_type, coalesce(list_position(['int', 'bigint', 'double'], data_type), 0))
               AS united_type,
           unnest({list(TRIP_TABLES)}) AS table_name
    FROM own GROUP BY column_name
)
SELECT table_name, column_name, data_type, united_type,
       CASE WHEN data_type IS NULL THEN 'absent' WHEN data_type <> united_type THEN 'widened'
            ELSE 'same' END AS status,
       max(n_rows) OVER (PARTITION BY table_name) AS n_rows, coalesce(n_non_null, 0) AS n_present
FROM united LEFT JOIN own USING (table_name, column_name)
"""


def conform_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast legacy trips to the current schema, quarantining rows that cannot be converted."""
    scratch_dir = create_scratch_folder(spark, "conform")
    conformed = conform_legacy(
        load_table(spark, data_dir, "trips_legacy"),
        output=files.join_path(scratch_dir, "trips"),
        quarantine=files.join_path(scratch_dir, "quarantine"),
    )
    trip_cols = (
        PICKUP_TIME,
        PASSENGERS,
        "rate_code",
        DISTANCE,
        PICKUP_ZONE,
        DROPOFF_ZONE,
    )
    return conformed.select(SOURCE_FILE, *trip_cols, PAYMENT, FARE, TIP)


CONFORM_LEGACY_TRIPS_SQL = f"""
SELECT source_file, pickup_ts, passengers::BIGINT AS passenger_count, rate::BIGINT AS rate_code,
       trip_distance, pulocationid, dolocationid, payment_type::BIGINT AS payment_type,
       fare_amount, tip_amount
FROM (
    SELECT *, {PASSENGERS_SQL} AS passengers, {without_nan_sql("rate_code")} AS rate
    FROM trips_legacy
)
WHERE try_cast(passengers AS BIGINT) IS NOT DISTINCT FROM passengers
  AND try_cast(rate AS BIGINT) IS NOT DISTINCT FROM rate
"""


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips to CSV with a header and read them back unchanged."""
    trips = load_table(spark, data_dir, "trips")
    export_dir = create_scratch_folder(spark, "export")
    write_csv(trips, export_dir)
    return read_csv(spark, export_dir, trips.schema)


EXPORT_TRIPS_CSV_SQL = "SELECT * FROM trips"


def append_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming batch's new months and report the action and totals per stored file."""
    table = MonthlyTable(spark, create_scratch_folder(spark, "append"))
    table.append_missing(load_table(spark, data_dir, "trips"))
    actions = table.append_missing(load_table(spark, data_dir, "trips_incoming"))
    totals = compute_mean_state(table.read(), [SOURCE_FILE]).withColumnRenamed(
        "n_trips", "n_rows"
    )
    return actions.join(totals, SOURCE_FILE).drop("n_fares")


APPEND_MISSING_MONTHS_SQL = f"""
SELECT source_file, action, count(*) AS n_rows, sum({FARE_SQL}) AS fare_sum
FROM (
    SELECT *, CASE WHEN source_file IN (SELECT source_file FROM trips_incoming)
                   THEN 'skipped' ELSE 'kept' END AS action
    FROM trips
    UNION ALL
    SELECT *, 'appended' FROM trips_incoming
    WHERE source_file NOT IN (SELECT source_file FROM trips)
)
GROUP BY ALL
"""


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite reissued files, add new ones and return the stored trips with each file's action."""
    table = MonthlyTable(spark, create_scratch_folder(spark, "replace"))
    table.replace_files(load_table(spark, data_dir, "trips"))
    actions = table.replace_files(load_table(spark, data_dir, "trips_incoming"))
    joined = table.read().join(
        broadcast_if_small(actions, actions.count()), SOURCE_FILE
    )
    return joined.select(
        SOURCE_FILE, TRIP_ID, "action", PICKUP_TIME, PASSENGERS, DISTANCE, FARE
    )


REPLACE_REISSUED_MONTHS_SQL = f"""
SELECT source_file, trip_id,
       CASE WHEN source_file NOT IN (SELECT source_file FROM trips_incoming) THEN 'kept'
            WHEN source_file IN (SELECT source_file FROM trips) THEN 'replaced'
            ELSE 'added' END AS action,
       pickup_ts, passenger_count, trip_distance, fare_amount
FROM ({AFTER_REISSUE_SQL})
"""


def refresh_fare_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the per-file summary with incoming trips and return mean fare per passenger count."""
    summary = MonthlyTable(spark, create_scratch_folder(spark, "fare-summary"))
    fare_summary.refresh_summary(summary, load_table(spark, data_dir, "trips"))
    fare_summary.refresh_summary(summary, load_table(spark, data_dir, "trips_incoming"))
    return fare_summary.mean_fares(summary.read()).drop("fare_sum")


REFRESH_FARE_MEANS_SQL = f"""
SELECT passenger_count, count(DISTINCT source_file) AS n_files, count(*) AS n_trips,
       count({FARE_SQL}) AS n_fares, avg({FARE_SQL}) AS mean_fare_amount
FROM ({AFTER_REISSUE_SQL})
GROUP BY ALL
"""


def merged_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge current and legacy per-file aggregates into mean fares per non-null passenger count."""
    trips = union_monthly_tables(
        [
            load_table(spark, data_dir, "trips"),
            load_table(spark, data_dir, "trips_legacy"),
        ]
    )
    summary = materialize_as_parquet(
        compute_mean_state(trips, [SOURCE_FILE, PASSENGERS]), "fare-summary"
    )
    return fare_summary.mean_fares(summary, drop_null_keys=True).drop("n_trips")


MERGED_GROUP_MEAN_SQL = f"""
SELECT passenger_count, count(DISTINCT source_file) AS n_files, count({FARE_SQL}) AS n_fares,
       sum({FARE_SQL}) AS fare_sum, avg({FARE_SQL}) AS mean_fare_amount
FROM ({MONTHLY_ROWS_SQL})
WHERE {PASSENGERS_SQL} IS NOT NULL
GROUP BY ALL
"""


def monthly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null pickup times, out-of-month trips and duplicate records per source file."""
    return audits.audit_files(load_table(spark, data_dir, "trips"))


MONTHLY_FILE_AUDIT_SQL = """
WITH originals AS (
    SELECT * EXCLUDE (trip_id, source_file), min(trip_id) AS first_id FROM trips GROUP BY ALL
)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (pickup_ts IS NULL) AS n_undated,
       count(*) FILTER (NOT contains(source_file, strftime(pickup_ts, '%Y-%m'))) AS n_outside_month,
       count(*) FILTER (trip_id NOT IN (SELECT first_id FROM originals)) AS n_repeats,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM trips
GROUP BY source_file
"""


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, removed and added rows in each incoming file versus its stored version."""
    stored = load_table(spark, data_dir, "trips")
    incoming = load_table(spark, data_dir, "trips_incoming")
    return audits.compute_reissue_changes(stored, incoming)


REISSUE_CHANGES_SQL = f"""
WITH later AS (SELECT * EXCLUDE (trip_id) FROM trips_incoming),
earlier AS (
    SELECT * EXCLUDE (trip_id) FROM trips WHERE source_file IN (SELECT source_file FROM later)
)
SELECT source_file, count(*) FILTER (sign = 0) AS n_unchanged,
       count(*) FILTER (sign < 0) AS n_removed, count(*) FILTER (sign > 0) AS n_added,
       coalesce(sum(sign * {FARE_SQL}) FILTER (sign <> 0), 0) AS fare_change
FROM (
    SELECT *, 0 AS sign FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT *, 1 FROM (FROM later EXCEPT ALL FROM earlier)
)
GROUP BY source_file
"""


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per pickup month, charges that pass cleaning but were cancelled by a reversal."""
    return audits.summarize_reversed_fares(load_table(spark, data_dir, "trips"))


REVERSED_FARES_SQL = f"""
WITH charges AS (
    SELECT pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, fare_amount AS amount
    FROM ({CLEAN_SQL})
),
reversals AS (
    SELECT pickup_ts, dropoff_ts, pulocationid, dolocationid, trip_distance, -fare_amount AS amount
    FROM trips WHERE fare_amount < 0
)
SELECT date_trunc('month', pickup_ts)::DATE AS pickup_month,
       count(*) FILTER (kind = 'charge') AS n_charges,
       count(*) FILTER (kind = 'reversal') AS n_reversals,
       count(*) FILTER (kind = 'cancelled') AS n_cancelled,
       coalesce(sum(amount) FILTER (kind = 'cancelled'), 0) AS cancelled_fares
FROM (
    SELECT *, 'charge' AS kind FROM charges
    UNION ALL SELECT *, 'reversal' FROM reversals
    UNION ALL SELECT *, 'cancelled' FROM (FROM charges INTERSECT ALL FROM reversals)
)
GROUP BY ALL
"""
