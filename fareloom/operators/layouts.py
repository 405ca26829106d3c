"""Reconcile schemas whose columns differ in order, case, presence or numeric type."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr
from pyspark.sql.types import DataType, NullType, NumericType

from fareloom.config import MONTHLY_PATTERN, SOURCE_FILE
from fareloom.functions.columns import array_sql, quoted, text_sql
from fareloom.functions.missing import (
    is_floating_point_column,
    is_present_sql,
    null_if_missing,
)
from fareloom.functions.patterns import column_matches
from fareloom.operators.profile import profile


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates.

    Names are lowercased, missing columns are filled with null, and numeric types are widened.
    Any other type conflict raises an error, since Spark's implicit casts would change values.
    """
    tables = [with_lower_case_names(table) for table in tables]
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for table in tables:
        for field in table.schema.toNullable():
            if not isinstance(field.dataType, NullType):
                types_by_column[field.name].add(field.dataType)
    for name, dtypes in types_by_column.items():
        if len(dtypes) > 1 and not all(
            isinstance(dtype, NumericType) for dtype in dtypes
        ):
            type_names = " and ".join(sorted(dtype.simpleString() for dtype in dtypes))
            raise ValueError(f"column {name} cannot be both {type_names}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_monthly_tables(
    tables: Sequence[DataFrame], pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    """Union the tables, keeping only rows whose ``source_file`` matches ``pattern``."""
    return union_all(tables).filter(column_matches(SOURCE_FILE, pattern))


def build_schema_drift_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each table's columns with the unified schema and count their non-missing values.

    ``status`` is ``absent``, ``widened`` or ``same``. Each table is scanned once.
    """
    unified_schema = dict(union_all(list(tables.values())).dtypes)
    reports = [
        _compute_schema_drift(name, table, unified_schema)
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _compute_schema_drift(
    table_name: str, table: DataFrame, unified_schema: Mapping[str, str]
) -> DataFrame:
    columns = {name.lower() for name in table.columns}
    # Fill missing columns with an untyped null, which Spark reports as ``void``.
    aligned_df = table.selectExpr(
        *[
            f"{quoted(name) if name in columns else 'NULL'} AS {quoted(name)}"
            for name in unified_schema
        ]
    )
    return profile(aligned_df).selectExpr(
        f"{text_sql(table_name)} AS table_name",
        "column_name",
        "nullif(data_type, 'void') AS data_type",
        f"element_at({array_sql(map(text_sql, unified_schema.values()))}, position) AS united_type",
        "CASE data_type WHEN 'void' THEN 'absent' WHEN united_type THEN 'same' ELSE 'widened' END"
        " AS status",
        "n_rows",
        "n_non_null AS n_present",
    )


def narrow_to_integers(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast the numeric ``columns`` to ``bigint`` in rows where every cast is lossless.

    Returns the converted rows, with NaN as null, and the rejected rows unchanged with their
    ``offending_columns``: those that are fractional, infinite or out of range.
    """
    checks = [
        f"if({_lossy_cast_sql(df, name)}, {text_sql(name)}, NULL)" for name in columns
    ]
    offending_columns = array_join(expr(array_sql(checks)), ",")
    casts = {name: null_if_missing(df, name).try_cast("bigint") for name in columns}
    return (
        df.filter(offending_columns == "").withColumns(casts),
        df.filter(offending_columns != "").withColumn(
            "offending_columns", offending_columns
        ),
    )


def _lossy_cast_sql(df: DataFrame, name: str) -> str:
    column_sql = quoted(name)
    is_lossy_sql = f"try_cast({column_sql} AS bigint) IS DISTINCT FROM {column_sql}"
    if is_floating_point_column(df, name):
        # The cast clamps 2**63 to the maximum bigint, and the two compare equal as doubles.
        is_lossy_sql += f" OR {column_sql} >= pow(2, 63)"
    return f"{is_present_sql(df, name)} AND ({is_lossy_sql})"
