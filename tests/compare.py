"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

TABLES = ("trips", "trips_incoming", "trips_legacy", "zones", "zone_lines")


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return conn.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read a report without Spark, as an external tool would. It must be a single CSV file."""
    (path,) = report_dir.glob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Duplicates count, and NaN is distinct from null."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            _values_equal(a, b, tolerance) for a, b in pairs
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        result.schema.simpleString() == schema.simpleString()
    ), result.schema.simpleString()
    assert_same_rows(result, expected)


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if value is None or value != value:
            return (value is None, "", 0)
        if isinstance(value, float):
            return (2, "", float(f"{value:.7g}"))
        return (2, "", value) if isinstance(value, int) else (3, str(value), 0)

    return [to_sortable(value) for value in row]
