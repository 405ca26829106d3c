"""Numerically stable standard deviations and correlations.

These functions never subtract large sums of squares, which avoids catastrophic cancellation when
values have a large mean and a small variance.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from fareloom.functions.columns import array_sql, quoted, text_sql
from fareloom.functions.missing import nan_to_null


def varies_sql(col_name: str) -> str:
    """Return SQL that checks whether a column has at least two distinct values in a group.

    Compares min and max because the computed variance of a constant may not be exactly zero.
    """
    return f"min({quoted(col_name)}) < max({quoted(col_name)})"


def sample_stddev(col: Column | str) -> Column:
    """Return the sample standard deviation (divisor n - 1), ignoring nulls and NaNs.

    The result is null for fewer than two values, and exactly 0 if all values are equal.
    """
    col = nan_to_null(col)
    return when(F.min(col) < F.max(col), stddev_samp(col)).when(count(col) > 1, 0.0)


def moments(col: Column | str) -> Column:
    """Aggregate non-missing values into a struct of count, mean and sum of squared deviations."""
    col = nan_to_null(col)
    return struct(
        count(col).alias("n"),
        avg(col).alias("mean"),
        (var_pop(col) * count(col)).alias("squares"),
    )


def squared_deviation_increment(stats: Column, window: WindowSpec) -> Column:
    """Return a :func:`moments` row's contribution to the running sum of squared deviations (M2).

    This is the row's own M2 plus a correction for the difference between its mean and that of the
    preceding rows (Chan, Golub and LeVeque, 1983). Summing it over any prefix of ``window`` gives
    the M2 of the pooled values.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    n = stats["n"]
    n_preceding = F.sum(stats["n"]).over(preceding)
    delta = stats["mean"] - try_divide(
        F.sum(n * stats["mean"]).over(preceding), n_preceding
    )
    correction = try_divide(delta * delta * n * n_preceding, n + n_preceding)
    return stats["squares"] + coalesce(correction, lit(0.0))


def stddev_from_squares(m2: Column, n: Column) -> Column:
    """Return the sample standard deviation from a sum of squared deviations, or null if n < 2."""
    return sqrt(try_divide(m2, n - 1))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns in a single scan.

    The columns must have no missing values. The correlation is null if either column is constant.
    """
    stddevs = {
        name: f"if({varies_sql(name)}, stddev_pop({quoted(name)}), 0)"
        for name in columns
    }
    pairs_sql = array_sql(f"""struct(
            {text_sql(a)} AS column_a,
            {text_sql(b)} AS column_b,
            count(*) AS n_trips,
            try_divide(covar_pop({quoted(a)}, {quoted(b)}), {stddevs[a]} * {stddevs[b]})
                AS correlation
        )""" for a, b in combinations(columns, 2))
    return df.selectExpr(f"inline({pairs_sql})")
