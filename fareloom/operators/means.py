"""Compute mean fares per group, directly or from stored sums and counts, ignoring missing fares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from fareloom.config import FARE, PASSENGERS
from fareloom.functions.missing import is_present_sql, null_if_missing, nan_to_null


def compute_mean_state(
    trips: DataFrame, keys: Sequence[str], fare_col: str = FARE
) -> DataFrame:
    """Compute additive partial aggregates per group: ``n_trips``, ``n_fares`` and ``fare_sum``.

    Null and NaN keys form one group.
    """
    fare = nan_to_null(fare_col)
    return trips.groupBy(*[null_if_missing(trips, key).alias(key) for key in keys]).agg(
        count("*").alias("n_trips"),
        count(fare).alias("n_fares"),
        F.sum(fare).alias("fare_sum"),
    )


def merge_means(states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum :func:`compute_mean_state` rows before dividing, since a mean of means would be wrong.

    ``n_parts`` counts the partial aggregates merged into each group.
    """
    totals = [F.sum(name).alias(name) for name in ("n_trips", "n_fares", "fare_sum")]
    return _with_mean(
        states_df.groupBy(*keys).agg(count("*").alias("n_parts"), *totals)
    )


def compute_group_mean(
    trips: DataFrame,
    key: str = PASSENGERS,
    fare_col: str = FARE,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Compute ``n_trips``, ``n_fares`` and ``mean_fare_amount`` per key, in batch or streaming.

    Trips with a missing key form their own group unless ``drop_null_keys`` is set.
    """
    if drop_null_keys:
        trips = trips.filter(is_present_sql(trips, key))
    return _with_mean(compute_mean_state(trips, [key], fare_col)).drop("fare_sum")


def _with_mean(states_df: DataFrame) -> DataFrame:
    return states_df.withColumn("mean_fare_amount", try_divide("fare_sum", "n_fares"))
