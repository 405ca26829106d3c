"""Clean raw trips into the modelling table and report on the rejected rows.

A trip is clean if its features and fare are all present, and its fare, distance and passenger count
are positive. There are no upper bounds, and other columns are not validated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    avg,
    count,
    count_if,
    expr,
    try_divide,
    when,
)

from fareloom.config import FARE, MODEL_COLUMNS, POSITIVE_COLUMNS, SOURCE_FILE
from fareloom.functions.columns import array_sql, quoted, require_columns, text_sql
from fareloom.functions.missing import is_present_sql, nan_to_null


def project(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order and apply the optional ``rename`` mapping."""
    require_columns(df, columns)
    new_names = [(rename or {}).get(name, name) for name in columns]
    return df.selectExpr(*map(quoted, columns)).toDF(*new_names)


def is_clean(
    df: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    positive: Sequence[str] = POSITIVE_COLUMNS,
) -> Column:
    """Return a predicate that all ``columns`` are present, and above zero if also in ``positive``.

    The checks form a flat conjunction, so all but the NaN checks push down to the Parquet scan.
    """
    predicates = [is_present_sql(df, name) for name in columns]
    predicates += [f"{quoted(name)} > 0" for name in columns if name in positive]
    return expr(" AND ".join(predicates))


def is_complete(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> Column:
    """Return a predicate that none of ``columns`` is null or NaN."""
    return is_clean(df, columns, positive=())


def is_positive(df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS) -> Column:
    """Return a predicate that all ``columns`` are positive. NaN fails despite sorting highest."""
    return is_clean(df, columns, positive=columns)


def drop_missing(df: DataFrame, columns: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.filter(is_complete(df, columns))


def keep_positive(
    df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS
) -> DataFrame:
    """Keep rows where all ``columns`` are positive."""
    return df.filter(is_positive(df, columns))


def clean(
    trips: DataFrame,
    keep: Sequence[str] = (),
    columns: Sequence[str] = MODEL_COLUMNS,
    positive: Sequence[str] = POSITIVE_COLUMNS,
) -> DataFrame:
    """Return clean trips with the unvalidated ``keep`` columns followed by the model columns."""
    projected_df = project(trips, [*keep, *columns])
    return projected_df.filter(is_clean(trips, columns, positive))


def get_rejected_trips(
    trips: DataFrame,
    columns: Sequence[str] = MODEL_COLUMNS,
    positive: Sequence[str] = POSITIVE_COLUMNS,
) -> DataFrame:
    """Return the trips that :func:`clean` drops, with their rejection ``stage`` and ``reasons``."""
    require_columns(trips, columns)

    def rejection_reason_sql(name: str) -> str:
        cases = (
            f"WHEN NOT {is_present_sql(trips, name)} THEN {text_sql(f'missing:{name}')}"
        )
        if name in positive:
            cases += (
                f" WHEN {quoted(name)} <= 0 THEN {text_sql(f'not_positive:{name}')}"
            )
        return f"CASE {cases} END"

    return trips.filter(~is_clean(trips, columns, positive)).withColumns(
        {
            "stage": when(is_complete(trips, columns), "not_positive").otherwise(
                "incomplete"
            ),
            "reasons": array_join(
                expr(array_sql(map(rejection_reason_sql, columns))), ","
            ),
        }
    )


def compute_cleaning_funnel(
    trips: DataFrame, by: Sequence[str] = (SOURCE_FILE,)
) -> DataFrame:
    """Count raw, complete, positive and clean trips per group, with the fraction retained."""
    counts_df = trips.groupBy(*by).agg(
        count("*").alias("n_raw"),
        count_if(is_complete(trips)).alias("n_complete"),
        count_if(is_positive(trips)).alias("n_positive"),
        count_if(is_clean(trips)).alias("n_clean"),
    )
    return counts_df.withColumn("kept_share", try_divide("n_clean", "n_raw"))


def summarize_missing_patterns(trips: DataFrame) -> DataFrame:
    """Return the trip count, clean trip count and mean fare for each set of missing columns.

    Columns that are missing together suggest a common cause, such as a booking channel. If those
    trips' fares differ from the rest, dropping them biases the modelling table.
    """
    flags = {f"has_{index}": name for index, name in enumerate(trips.columns)}
    presence = [
        expr(f"{is_present_sql(trips, name)} AS {flag}") for flag, name in flags.items()
    ]
    patterns_df = trips.groupBy(*presence).agg(
        count("*").alias("n_trips"),
        count_if(is_clean(trips)).alias("n_clean"),
        avg(nan_to_null(FARE)).alias("mean_fare"),
    )
    missing_sql = array_sql(
        f"if({flag}, NULL, {text_sql(name)})" for flag, name in flags.items()
    )
    return patterns_df.selectExpr(
        f"array_join({missing_sql}, ',') AS missing_columns",
        "n_trips",
        "n_clean",
        "mean_fare",
    )
