"""Deterministic train/test splits. Each adds a ``split`` column and keeps every row.

``randomSplit`` and ``sampleBy`` sample per partition, so their results depend on the file layout.
These splits hash each row instead, so assignments are stable across runs and task retries.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count_if,
    first,
    lead,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from fareloom.config import FARE_CLASS, SEED, TEST_FRACTION, TRIP_ID
from fareloom.functions.columns import column
from fareloom.functions.hashing import key_hash
from fareloom.operators.keys import DUPLICATE_INDEX, with_duplicate_index
from fareloom.operators.ranking import build_quota_filter

SPLIT = "split"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Thresholds apply to a 32-bit value: the first eight hex digits of a hash.
_HASH_RANGE = 2**32

# Target number of rows per cyclic-shift group (ring) in :func:`with_permuted`.
RING_SIZE = 100_000


def split_random(
    rows: DataFrame,
    key: str = TRIP_ID,
    test: float = TEST_FRACTION,
    validation: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Split by key hash. Fractions are approximate, and new rows never reassign existing ones."""
    row_hash = key_hash(key, seed)
    split_col = when(row_hash < f"{_hash_threshold(_to_fraction(test)):08x}", TEST)
    if validation:
        holdout_threshold = _hash_threshold(
            _to_fraction(test) + _to_fraction(validation)
        )
        split_col = split_col.when(row_hash < f"{holdout_threshold:08x}", VALIDATION)
    return rows.withColumn(SPLIT, split_col.otherwise(TRAIN))


def split_exact(
    rows: DataFrame, key: str = TRIP_ID, test: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Hold out the ``ceil(test * n)`` rows with the lowest hashes. The key must be unique."""
    return split_stratified(rows, lit(0), key, test, seed)


def split_stratified(
    rows: DataFrame,
    label: Column | str = FARE_CLASS,
    key: str = TRIP_ID,
    test: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out ``ceil(test * n)`` rows, stratified by label, taking the lowest hashes per class."""
    row_hash = key_hash(key, seed)
    is_test = build_quota_filter(
        rows,
        order=[row_hash, column(key)],
        bucket=substring(row_hash, 1, 3),
        quotas=lambda class_counts: allocate_quotas(class_counts, test),
        stratum=column(label),
    )
    return rows.withColumn(SPLIT, when(is_test, TEST).otherwise(TRAIN))


def allocate_quotas(
    counts: Mapping[Hashable, int], fraction: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * n)`` rows across classes using the largest remainder method.

    Ties go to the lower label.
    """
    n = sum(counts.values())
    total = math.ceil(_to_fraction(fraction) * n)
    quotas = {label: total * count // n for label, count in counts.items()}
    ranked = sorted(
        counts, key=lambda label: (-(total * counts[label] % n), label is None, label)
    )
    for label in ranked[: total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_keyless(
    rows: DataFrame, test: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split rows that have no key, assigning each row independently.

    Hashing only the values would put all duplicates of a row in one split, so a frequent row would
    skew the fractions. The hash therefore includes each row's duplicate index.
    """
    columns = [column(name) for name in rows.columns]
    row_hash = pmod(xxhash64(lit(seed), *columns, DUPLICATE_INDEX), lit(_HASH_RANGE))
    split_col = when(row_hash < _hash_threshold(_to_fraction(test)), TEST).otherwise(
        TRAIN
    )
    return with_duplicate_index(rows).select(*columns, split_col.alias(SPLIT))


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split, without the ``split`` column."""
    return split_df.filter(col(SPLIT) == split_name).drop(SPLIT)


def split_sizes(split_df: DataFrame) -> DataFrame:
    """Return a single row with ``n_train``, ``n_validation`` and ``n_test``."""
    return split_df.agg(
        *[
            count_if(col(SPLIT) == name).alias(f"n_{name}")
            for name in (TRAIN, VALIDATION, TEST)
        ]
    )


def assign_fold(n_folds: int, key: str = TRIP_ID, seed: int = SEED) -> Column:
    """Return each row's zero-based cross-validation fold."""
    row_hash = conv(substring(key_hash(key, seed), 1, 8), 16, 10).cast("bigint")
    return (row_hash % n_folds).cast("int")


def with_permuted(
    rows: DataFrame,
    columns: Sequence[str],
    key: str = TRIP_ID,
    seed: int = SEED,
    ring_size: int = RING_SIZE,
) -> DataFrame:
    """Add a ``permuted`` struct of ``columns`` from another random row, using each row once.

    Rows are hashed into groups (rings), and values are cyclically shifted by one row within each.
    Every row is equally likely to be the source, and no task processes more than a few rings.
    """
    n_rings = max(1, rows.count() // ring_size)
    row_hash = xxhash64(lit(seed), column(key))
    window = Window.partitionBy(pmod(row_hash, lit(n_rings))).orderBy(
        row_hash, column(key)
    )
    values = struct(*columns)
    return rows.withColumn(
        "permuted", coalesce(lead(values).over(window), first(values).over(window))
    )


def _to_fraction(value: float) -> Fraction:
    """Convert via the decimal string to avoid float error, so that 0.2 of 15 rows is exactly 3."""
    return Fraction(str(value))


def _hash_threshold(frac: Fraction) -> int:
    if not 0 <= frac < 1:
        raise ValueError(
            f"the held-out share must be at least 0 and below 1, not {float(frac)}"
        )
    return math.floor(frac * _HASH_RANGE)
