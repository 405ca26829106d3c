"""Helpers for missing values. Trip files use both null and NaN, but Spark skips only null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnan, when
from pyspark.sql.types import DoubleType, FloatType

from fareloom.functions.columns import column, column_type, quoted


def is_floating_point_column(df: DataFrame, name: str) -> bool:
    """Check whether the column has a floating-point type."""
    return isinstance(column_type(df, name), (FloatType, DoubleType))


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null in a numeric column."""
    col = column(col)
    return when(~isnan(col), col)


def null_if_missing(df: DataFrame, name: str) -> Column:
    """Normalise missing values to null in a column of any type."""
    return nan_to_null(name) if is_floating_point_column(df, name) else column(name)


def is_present_sql(df: DataFrame, name: str) -> str:
    """Build a SQL predicate checking that a column of any type is neither null nor NaN."""
    not_nan = (
        f" AND NOT isnan({quoted(name)})" if is_floating_point_column(df, name) else ""
    )
    return f"({quoted(name)} IS NOT NULL{not_nan})"


def all_finite(*names: str) -> Column:
    """Return true where all named columns are finite. NaN fails as Spark sorts it above infinity."""
    return expr(
        " AND ".join(f"abs(double({quoted(name)})) < double('inf')" for name in names)
    )
