"""Sort-based exact deduplication of documents.

The corpus is range-partitioned on sampled boundaries. Spark's external sort makes equal texts
adjacent within each partition, and every text is compared in full with the previous one. Equality
never depends on a hash, and the texts are shuffled once.

A boundary may fall inside a duplicate group, which avoids skew even if one group holds most of the
corpus. Such a group produces one run of equal texts in each partition it spans, and those few runs
are merged afterwards, again by comparing their texts.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
)

from fareloom.config import SEED
from fareloom.llm.frames import text_or_empty
from fareloom.session import get_shuffle_partitions
from fareloom.workspace import materialize_as_parquet

Normaliser = Callable[[Column], Column]
Keep = Literal["smallest", "largest"]

SAMPLES_PER_RANGE = 50
PREFIX_BYTES = 16
CONTENT_KEY_BYTES = PREFIX_BYTES + 8
KEY_BYTES = CONTENT_KEY_BYTES + 8


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def ignoring_case_and_spacing(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and trim it."""
    return lower(trim(regexp_replace(text, r"\s+", " ")))


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows are grouped by normalised text, and the one with the smallest or largest id is kept. Null
    texts are treated as empty. Exactly one row per group is kept, even if rows are identical. A row
    with a null id is kept only if all ids in its group are null. Empty input returns no rows.
    """
    run_window = Window.partitionBy("range", "run")
    runs_df = _sorted_runs(docs.select("doc_id", "text"), normalise, keep).select(
        "doc.doc_id",
        "range",
        "run",
        "leads",
        sha2("content", 256).alias("text_sha256"),
        when(col("leads") & col("split"), col("content")).alias("content"),
    )
    keep_id = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    run_stats = {
        "run_keep_id": keep_id.over(run_window),
        "run_size": count("*").over(run_window),
    }
    runs_df = materialize_as_parquet(runs_df.withColumns(run_stats), "sorted-runs")

    group_window = Window.partitionBy("content")
    merged_df = runs_df.filter("content IS NOT NULL").select(
        "range",
        "run",
        keep_id.over(group_window).alias("merged_keep_id"),
        F.sum("run_size").over(group_window).alias("merged_size"),
        _is_first_in_group(group_window, col("doc_id"), keep).alias("wins"),
    )
    # Safe to broadcast: only runs at a range boundary are merged, about two per partition.
    return runs_df.join(broadcast(merged_df), ["range", "run"], "left").selectExpr(
        "doc_id",
        "coalesce(merged_keep_id, run_keep_id) AS keep_id",
        "coalesce(merged_size, run_size) AS group_size",
        "leads AND coalesce(wins, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns unchanged."""
    first_rows_df = _sorted_runs(docs, normalise, keep).filter("leads")
    is_first = _is_first_in_group(
        Window.partitionBy("content"), col("doc.doc_id"), keep
    )
    merged_df = (
        first_rows_df.filter("split").withColumn("wins", is_first).filter("wins")
    )
    return (
        first_rows_df.filter("NOT split")
        .select("doc.*")
        .union(merged_df.select("doc.*"))
    )


def _sorted_runs(docs: DataFrame, normalise: Normaliser, keep: Keep) -> DataFrame:
    """Sort the rows as ``doc`` structs and number the runs of equal ``content`` in each range.

    ``leads`` flags the first row of a run in ``keep`` order. ``split`` flags runs whose duplicate
    group may continue in another range.
    """
    keep_order = _keep_order(col("doc.doc_id"), keep)
    content_key = _content_key(normalise(text_or_empty()))
    partition_key = concat(content_key, _hash_bytes(col("doc_id")))
    boundaries = _sample_range_boundaries(docs, partition_key)
    packed_boundaries = lit(b"".join(boundaries))

    def get_boundary(position: Column, n_bytes: int = KEY_BYTES) -> Column:
        boundary = substring(packed_boundaries, (position - 1) * KEY_BYTES + 1, n_bytes)
        return when(position.between(1, len(boundaries)), boundary)

    def bisect_step(low: Column, step: Column) -> Column:
        return when(get_boundary(low + step) <= col("key"), low + step).otherwise(low)

    def matches_boundary(position: Column) -> Column:
        key_prefix = substring("key", 1, CONTENT_KEY_BYTES)
        return get_boundary(position, CONTENT_KEY_BYTES).eqNullSafe(key_prefix)

    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    is_split = matches_boundary(col("range")) | matches_boundary(col("range") + 1)
    sorted_window = Window.partitionBy("range").orderBy("content", keep_order)
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        docs.select(struct("*").alias("doc"), partition_key.alias("key"))
        .withColumn("range", aggregate(steps, lit(0), bisect_step))
        .select("doc", "range", is_split.alias("split"))
        .repartitionById(len(boundaries) + 1, "range")
        .withColumn("content", normalise(coalesce("doc.text", lit(""))).cast("binary"))
        .withColumn(
            "leads", ~lag("content").over(sorted_window).eqNullSafe(col("content"))
        )
        .withColumn("run", count_if("leads").over(cumulative_window))
    )


def _sample_range_boundaries(docs: DataFrame, key: Column) -> list[bytes]:
    """Return evenly spaced keys from a sample sized by shuffle partition count, not corpus size."""
    n_ranges = get_shuffle_partitions(docs.sparkSession)
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(docs.count(), 1))
    sample = sorted(
        bytes(row[0]) for row in docs.sample(fraction, SEED).select(key).collect()
    )
    positions = range(1, n_ranges) if sample else ()
    return sorted(
        {sample[position * len(sample) // n_ranges] for position in positions}
    )


def _content_key(text: Column) -> Column:
    """Build a fixed-width key: the text's prefix, plus a hash to avoid skew on common prefixes."""
    content = text.cast("binary")
    return concat(rpad(content, PREFIX_BYTES, lit(b"\0")), _hash_bytes(content))


def _hash_bytes(value: Column) -> Column:
    return unhex(lpad(F.hex(xxhash64(value)), 16, "0"))


def _keep_order(doc_id: Column, keep: Keep) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return doc_id.asc_nulls_last() if keep == "smallest" else doc_id.desc_nulls_last()


def _is_first_in_group(window: Window, doc_id: Column, keep: Keep) -> Column:
    return row_number().over(window.orderBy(_keep_order(doc_id, keep))) == 1
