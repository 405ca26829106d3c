"""Select rows by rank without sorting an entire table or group in a single task."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fareloom.functions.columns import any_of
from fareloom.workspace import materialize

# Maximum number of rows a single task sorts during a cutoff search.
MAX_SORTED_ROWS = 200_000

# Maximum number of range partitions an oversized bucket is split into per iteration.
MAX_RANGES = 4096

# Maximum number of histogram buckets, across all strata, to collect to the driver.
MAX_BUCKETS = 500_000

Quotas = Callable[[Mapping[Hashable, int]], Mapping[Hashable, int]]


def head(rows: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows. Without ``order_by`` the result is nondeterministic."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)


def tail(rows: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in descending order."""
    return rows.orderBy(*map(desc, order_by)).limit(n)


def get_head_tail_candidates(
    rows: DataFrame, key: str, predicate: Column, n: int = 5
) -> DataFrame:
    """Return a few rows covering the ``n`` lowest and highest keys, with and without ``predicate``.

    Any number of heads and tails then cost about one scan in total. That scan finds the min and max
    key per hash bucket; the ``n``-th from each end becomes a pushdown filter, letting Parquet skip
    nearly all of a table whose keys increase in ingestion order. Nothing is materialized.
    """
    conditions = lit(True), predicate
    key_exprs = [when(condition, F.col(key)) for condition in conditions]
    grouped = rows.groupBy(pmod(xxhash64(key), lit(10 * n)))
    bucket_bounds = grouped.agg(
        *(array(F.min(expr), F.max(expr)) for expr in key_exprs)
    ).collect()

    def build_candidate_filter(index: int, condition: Column) -> Column:
        bounds = [row[index] for row in bucket_bounds if None not in row[index]]
        if len(bounds) < n:
            return condition
        min_keys, max_keys = map(sorted, zip(*bounds))
        return condition & (
            (F.col(key) <= min_keys[n - 1]) | (F.col(key) >= max_keys[-n])
        )

    return rows.filter(
        any_of(build_candidate_filter(*args) for args in enumerate(conditions, start=1))
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based row number in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in
    every task before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def build_quota_filter(
    rows: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    quotas: Quotas,
    stratum: Column | None = None,
    max_sorted: int = MAX_SORTED_ROWS,
) -> Column:
    """Build a predicate selecting exactly the first rows of each stratum, for quotas of any size.

    ``order`` must be a unique sort key. ``bucket`` is a coarser key that is non-decreasing in
    ``order``, such as a prefix. ``quotas`` maps stratum sizes to target row counts.

    One scan counts rows per bucket and a second ranks only the bucket containing each cutoff. A
    bucket too large to sort is range-partitioned and the search repeats on those ranges. The
    predicate compares against one cutoff per stratum, so ``rows`` itself is never shuffled.
    """
    stratum = lit(0) if stratum is None else stratum
    bucketed_df = rows.select(
        stratum.alias("stratum"),
        bucket.alias("bucket"),
        _as_struct(order).alias("rank"),
    )
    return any_of(
        stratum.eqNullSafe(value)
        & (_as_struct(order) <= _as_struct([*map(lit, cutoff)]))
        for value, cutoff in _find_cutoffs(bucketed_df, quotas, max_sorted).items()
    )


class _CutoffPosition(NamedTuple):
    """Location of a quota's cutoff: one-based row number ``place`` in a bucket of ``size`` rows."""

    bucket: Hashable
    size: int
    place: int


def _find_cutoffs(
    df: DataFrame, quotas: Quotas, max_sorted: int
) -> dict[Hashable, tuple]:
    counts = _count_buckets(df)
    target_counts = quotas(
        {stratum: sum(sizes.values()) for stratum, sizes in counts.items()}
    )
    positions = {
        stratum: _locate_cutoff(counts[stratum], n)
        for stratum, n in target_counts.items()
        if n > 0
    }
    if not positions:
        return {}

    df = _filter_to_cutoff_buckets(df, positions)
    while (
        n_remaining := sum(pos.size for pos in positions.values())
    ) > max_sorted * len(positions):
        df = _assign_range_buckets(df, min(MAX_RANGES, 4 * n_remaining // max_sorted))
        counts = _count_buckets(df)
        positions = {
            stratum: _locate_cutoff(counts[stratum], pos.place)
            for stratum, pos in positions.items()
        }
        if sum(pos.size for pos in positions.values()) == n_remaining:
            raise ValueError(
                "the order does not tell the rows apart; is the key unique?"
            )
        df = _filter_to_cutoff_buckets(df, positions)

    row_number = F.row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("rank")
    )
    is_cutoff = any_of(
        F.col("stratum").eqNullSafe(stratum) & (F.col("place") == pos.place)
        for stratum, pos in positions.items()
    )
    cutoff_rows = df.withColumn("place", row_number).filter(is_cutoff).collect()
    return {row.stratum: tuple(row.rank) for row in cutoff_rows}


def _count_buckets(df: DataFrame) -> dict[Hashable, dict[Hashable, int]]:
    histogram = df.groupBy("stratum", "bucket").count().take(MAX_BUCKETS + 1)
    if len(histogram) > MAX_BUCKETS:
        raise ValueError("too many strata; they are meant to be a few classes")
    counts: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    for stratum, bucket, size in histogram:
        if bucket is None:
            raise ValueError("rows with a null key have no place in the order")
        counts[stratum][bucket] = size
    return counts


def _locate_cutoff(
    bucket_sizes: Mapping[Hashable, int], row_number: int
) -> _CutoffPosition:
    for bucket, size in sorted(bucket_sizes.items()):
        if row_number <= size:
            return _CutoffPosition(bucket, size, row_number)
        row_number -= size
    raise ValueError("a quota exceeds the size of its stratum")


def _filter_to_cutoff_buckets(
    df: DataFrame, positions: Mapping[Hashable, _CutoffPosition]
) -> DataFrame:
    return df.filter(
        any_of(
            F.col("stratum").eqNullSafe(stratum) & (F.col("bucket") == pos.bucket)
            for stratum, pos in positions.items()
        )
    )


def _assign_range_buckets(df: DataFrame, n_ranges: int) -> DataFrame:
    # Range partitioning reads its input twice and resamples its boundaries each time it is planned.
    partitioned_df = materialize(df).repartitionByRange(n_ranges, "stratum", "rank")
    return materialize(partitioned_df.withColumn("bucket", spark_partition_id()))


def _as_struct(columns: Sequence[Column]) -> Column:
    return struct(*[col.alias(f"part_{index}") for index, col in enumerate(columns)])
