"""Join trips to a lookup table.

Joins follow SQL semantics: null keys never match, and duplicate lookup keys fan out their trips.
Tables are broadcast only after a size check. Above the thresholds both sides are shuffled, and
adaptive query execution splits skewed partitions. When only totals are needed, trips are
pre-aggregated to one row per key before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import FractionalType

from fareloom.config import PICKUP_ZONE, ZONE_ID
from fareloom.functions.columns import column_type
from fareloom.workspace import materialize

# Broadcast threshold for lookup tables, by size on disk.
MAX_BROADCAST_BYTES = 10 * 2**20

# Broadcast threshold for narrow derived tables that jobs join back: tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Maximum number of keys to apply as an IN filter instead of a join.
MAX_LISTED_KEYS = 1000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a derived table if its row count is within the threshold.

    Spark estimates an aggregate to be about as large as its input, so it cannot decide this itself.
    """
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, a single column of distinct keys with the same name.

    A small key set becomes an IN filter, which lets the scan skip files and row groups. A larger
    one is semi-joined, and broadcast if within the threshold to avoid shuffling or sorting ``df``.
    """
    (key,) = keys_df.columns
    key_values = [value for (value,) in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return df.filter(col(key).isin(key_values))
    keys_df = materialize(keys_df)
    return df.join(broadcast_if_small(keys_df, keys_df.count()), key, "semi")


def cast_lookup_key(
    lookup: DataFrame,
    trips: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
) -> DataFrame:
    """Cast the lookup key to the trip key's type, so the large side of the join needs no cast.

    A key that cannot be cast losslessly, such as 87.5, fails the job rather than dropping its trips
    or matching those of another key.
    """
    key = col(lookup_key)
    cast_key = key.cast(column_type(trips, trip_key))
    if isinstance(column_type(lookup, lookup_key), FractionalType):
        error_message = format_string(
            "the lookup key %s does not fit the trips' key", key
        )
        cast_key = when(cast_key != key, raise_error(error_message)).otherwise(cast_key)
    return lookup.withColumn(lookup_key, cast_key)


def join_lookup(
    trips: DataFrame,
    lookup: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
    how: str = "inner",
) -> DataFrame:
    """Join each trip to all matching lookup rows, keeping both join key columns."""
    lookup = _prepare_join_side(cast_lookup_key(lookup, trips, trip_key, lookup_key))
    return trips.join(lookup, trips[trip_key] == lookup[lookup_key], how)


def with_match_count(
    trips: DataFrame,
    lookup: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
) -> DataFrame:
    """Add ``n_matches``, the number of matching lookup rows. No trip is dropped or duplicated."""
    cast_df = cast_lookup_key(lookup, trips, trip_key, lookup_key)
    match_counts_df = cast_df.groupBy(col(lookup_key).alias(trip_key)).agg(
        count("*").alias("n_matches")
    )
    return trips.join(_prepare_join_side(match_counts_df), trip_key, "left").fillna(
        {"n_matches": 0}
    )


def count_trips_per_lookup_row(
    trips: DataFrame,
    lookup: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
) -> DataFrame:
    """Return the lookup rows that match at least one trip, each with its ``n_trips``."""
    trip_counts_df = trips.groupBy(trip_key).agg(count("*").alias("n_trips"))
    return join_lookup(trip_counts_df, lookup, trip_key, lookup_key).drop(
        trip_counts_df[trip_key]
    )


def join_count(
    trips: DataFrame,
    lookup: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
) -> DataFrame:
    """Return one row with ``n_joined``, the inner join's row count, without producing its rows."""
    matched_df = count_trips_per_lookup_row(trips, lookup, trip_key, lookup_key)
    return matched_df.agg(coalesce(F.sum("n_trips"), lit(0)).alias("n_joined"))


def compute_join_coverage(
    trips: DataFrame,
    lookup: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
) -> DataFrame:
    """Count the trips, lookup rows and joined rows for each join key on either side.

    ``status`` shows whether a key has no lookup rows (``unmatched``), has no trips
    (``unused``), fans out its trips (``multiplied``) or matches one lookup row (``matched``).
    """
    non_null_lookup_df = cast_lookup_key(lookup, trips, trip_key, lookup_key).filter(
        col(lookup_key).isNotNull()
    )
    tagged_keys_df = trips.select(
        col(trip_key).alias("zone_id"), lit(True).alias("is_trip")
    ).union(non_null_lookup_df.select(lookup_key, lit(False)))
    n_trips = count_if("is_trip")
    n_lookup_rows = count_if(~col("is_trip"))
    status = (
        when(n_lookup_rows == 0, "unmatched")
        .when(n_trips == 0, "unused")
        .when(n_lookup_rows > 1, "multiplied")
        .otherwise("matched")
    )
    return tagged_keys_df.groupBy("zone_id").agg(
        n_trips.alias("n_trips"),
        n_lookup_rows.alias("n_lookup_rows"),
        (n_trips * n_lookup_rows).alias("n_joined"),
        status.alias("status"),
    )


def diff_lookup_versions(
    trips: DataFrame,
    old: DataFrame,
    new: DataFrame,
    trip_key: str = PICKUP_ZONE,
    lookup_key: str = ZONE_ID,
) -> DataFrame:
    """Return the keys whose rows differ between two lookup versions, with affected trip counts.

    ``status`` is ``added``, ``removed`` or ``changed``. ``joined_change`` is the net change in the
    inner join's row count after switching to the new version.
    """
    old, new = (
        cast_lookup_key(version, trips, trip_key, lookup_key) for version in (old, new)
    )
    old_count = col("in_old")
    new_count = col("in_new")
    changed_df = (
        old.withColumn("is_new", lit(False))
        .union(new.select(*old.columns, lit(True)))
        .filter(col(lookup_key).isNotNull())
        .groupBy(*old.columns)
        .agg(
            count_if(~col("is_new")).alias("in_old"), count_if("is_new").alias("in_new")
        )
        .groupBy(col(lookup_key).alias("zone_id"))
        .agg(
            F.sum(old_count).alias("n_old_rows"),
            F.sum(new_count).alias("n_new_rows"),
            bool_or(old_count != new_count).alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )
    trip_counts_df = trips.groupBy(col(trip_key).alias("zone_id")).agg(
        count("*").alias("n_trips")
    )
    n_old = col("n_old_rows")
    n_new = col("n_new_rows")
    status = when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("changed")
    return (
        changed_df.join(trip_counts_df, "zone_id", "left")
        .fillna({"n_trips": 0})
        .withColumns(
            {"joined_change": col("n_trips") * (n_new - n_old), "status": status}
        )
    )


def _prepare_join_side(lookup: DataFrame) -> DataFrame:
    """Broadcast a small lookup table, or materialize a large one.

    Spark's skew join optimization needs the shuffle to feed the join directly, with no aggregate.
    """
    size_bytes = int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        broadcast(lookup) if size_bytes <= MAX_BROADCAST_BYTES else materialize(lookup)
    )
