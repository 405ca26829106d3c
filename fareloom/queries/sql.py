"""SQL fragments shared by multiple queries."""

CLEAN_SQL = """
SELECT *,
       CASE WHEN fare_amount < 15 THEN 0 WHEN fare_amount < 40 THEN 1 ELSE 2 END AS fare_class,
       md5('42:' || trip_id) AS ticket
FROM trips
WHERE fare_amount > 0 AND NOT isnan(fare_amount)
  AND trip_distance > 0 AND NOT isnan(trip_distance)
  AND passenger_count > 0
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND payment_type IS NOT NULL
"""

RULE_OF_THUMB_SQL = f"""
SELECT *,
       7.5e0 + 3.5e0 * trip_distance AS prediction,
       abs(fare_amount - prediction) AS abs_error,
       CASE WHEN prediction < 15 THEN 0 WHEN prediction < 40 THEN 1 ELSE 2 END AS predicted_class
FROM ({CLEAN_SQL})
"""

MONTHLY_ROWS_SQL = """
SELECT * FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM trips_legacy)
WHERE source_file LIKE 'yellow%.parquet' AND source_file NOT LIKE '%/%'
"""

AFTER_REISSUE_SQL = """
SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM trips_incoming)
UNION ALL
SELECT * FROM trips_incoming
"""


def without_nan_sql(expr: str) -> str:
    """Wrap a numeric SQL expression so that NaN becomes null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


FARE_SQL = without_nan_sql("fare_amount")
DISTANCE_SQL = without_nan_sql("trip_distance")
PASSENGERS_SQL = without_nan_sql("passenger_count::DOUBLE")
TIP_SQL = without_nan_sql("tip_amount")
FORMULA_SQL = f"({FARE_SQL} + {TIP_SQL}) * 1.5e0 / nullif({PASSENGERS_SQL} + 1, 0)"
MATCHES_SQL = "(SELECT count(*) FROM zones WHERE locationid = pulocationid)"

# Unpivot a table to one row per non-null, non-NaN value.
CELLS_SQL = """
SELECT file AS source_file, column_name
FROM (SELECT source_file AS file, COLUMNS(*)::VARCHAR FROM {table})
     UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (file))))
     JOIN (DESCRIBE {table}) USING (column_name)
WHERE NOT (column_type = 'DOUBLE' AND cell IN ('nan', '-nan'))
"""

# List a table's columns, mapping their data types to Spark type names.
COLUMNS_SQL = """
SELECT table_name, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = '{table}'
"""

PROFILE_SQL = f"""
SELECT c.*, (SELECT count(*) FROM {{table}}) AS n_rows, coalesce(n, 0) AS n_non_null
FROM ({COLUMNS_SQL}) c
LEFT JOIN (SELECT column_name, count(*) AS n FROM ({CELLS_SQL}) GROUP BY ALL) USING (column_name)
"""
