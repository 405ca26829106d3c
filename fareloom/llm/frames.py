"""DataFrame and SQL helpers shared by the text operators."""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, from_json, inline, lit

from fareloom.functions.columns import has_column

WORD = r"[^\x20\x09-\x0D]+"

# A hash table of this many ids takes a few tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while has_column(df, name):
        name += "_"
    return name


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if it is small. Larger ones use a shuffle join."""
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from one SQL literal, so that executors need no Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Inside a lambda, Spark would otherwise re-evaluate a common subexpression for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine: Callable[[str, str], str]) -> str:
    """Build SQL for a prefix scan of an integer array with ``combine``, starting from 0.

    Appending copies the array, so the scan works in blocks and first computes the carry into each.
    This keeps it efficient for arrays of a million elements.
    """
    block_size = 256

    def build_scan(array: str, initial: str) -> str:
        append_sql = f"array_append(sofar, {combine('element_at(sofar, -1)', 'item')})"
        return f"aggregate({array}, cast(array({initial}) AS array<int>), (sofar, item) -> {append_sql})"

    blocks = f"transform(sequence(0, size(items), {block_size}), at -> slice(items, at + 1, {block_size}))"
    block_totals = f"transform(blocks, one -> aggregate(one, 0, (all, item) -> {combine('all', 'item')}))"
    block_scans = f"transform(blocks, (one, n) -> slice({build_scan('one', 'carried[n]')}, 1, {block_size}))"
    scan_sql = let("carried", build_scan(block_totals, "0"), f"flatten({block_scans})")
    return let("items", values, let("blocks", blocks, scan_sql))
