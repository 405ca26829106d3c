"""Helpers for referencing columns and building SQL expressions.

Every ``Column`` operation is a call into the JVM, and a few hundred of them take longer than many
queries do. Expressions that span many columns are therefore built as SQL strings.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, treating dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_sql(number: float) -> str:
    """Format a finite number as a full-precision SQL double. A bare ``0.1`` parses as a decimal."""
    return f"{float(number)!r}D"


def array_sql(elements: Iterable[str]) -> str:
    """Build a SQL array from the given SQL expressions."""
    return f"array({', '.join(elements)})"


def column(name: Column | str) -> Column:
    """Return the column with this literal name. A ``Column`` is returned unchanged."""
    return expr(quoted(name)) if isinstance(name, str) else name


def has_column(df: DataFrame, name: str) -> bool:
    """Check whether ``df`` has the named column, ignoring case."""
    return name.lower() in map(str.lower, df.columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``names`` that are missing from ``df``."""
    missing = [name for name in names if not has_column(df, name)]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")


def column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of the named column, ignoring case."""
    require_columns(df, [name])
    return next(
        field.dataType for field in df.schema if field.name.lower() == name.lower()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))
