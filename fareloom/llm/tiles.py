"""Distribute a bucket's pairwise comparisons across tasks without materializing pairs as rows.

A bucket of any size is split into blocks of bounded weight, and a *tile* is one block or a pair of
blocks. Members may belong to a group (``party``) whose internal pairs are not needed. The group
with the largest weight gets dedicated blocks that are never paired with each other, so a bucket
with one huge group and a few other members takes only linear work.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct

from fareloom.llm.batches import (
    Batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    chunk_bounds,
)
from fareloom.workspace import materialize_as_parquet

TILE_KEY = ("bucket", "low_block", "high_block")
TILE_ASSIGNMENT_SCHEMA = "bucket long, low_block long, high_block long, is_high boolean"
PAIRS_PER_BATCH = 1 << 18


class Pairing(NamedTuple):
    """A batch of ``tiles``, their ``members``, each member's ``tile``, and member index pairs."""

    tiles: pa.RecordBatch
    members: pa.RecordBatch
    tile: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def only(self, selection: np.ndarray) -> "Pairing":
        return self._replace(left=self.left[selection], right=self.right[selection])


def assign_tiles(
    members: DataFrame, key_cols: Sequence[str], block_weight: int
) -> DataFrame:
    """Assign members to tiles, returning one row per member and tile.

    ``members`` must have ``bucket``, ``weight``, a nullable ``party``, and the ``key_cols``.
    """
    group_stats = members.groupBy("bucket", "party").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        F.sum("n").alias("n"),
        F.sum("weight").alias("total"),
        expr("nvl(max(nvl2(party, weight, NULL)), 0) AS inner"),
        expr("max_by(party, nvl2(party, weight, NULL)) AS heaviest"),
    )
    block_counts = bucket_stats.filter("n > 1 AND total > inner").selectExpr(
        "bucket",
        f"if(total > {block_weight}, heaviest, NULL) AS inner_party",
        f"ceil((total - inner) / {block_weight}) AS n_outer",
        f"if(total > {block_weight}, ceil(inner / {block_weight}), 0) AS n_inner",
    )
    hash_sql = f"xxhash64({', '.join(key_cols)})"
    block_sql = f"if(party = inner_party, n_outer + pmod({hash_sql}, n_inner), pmod({hash_sql}, n_outer))"
    paired_blocks_sql = "sequence(0, n_outer + if(party = inner_party, 0, n_inner) - 1)"
    # Materialize the block counts so adaptive query execution can split skewed buckets in the join.
    return (
        members.join(materialize_as_parquet(block_counts, "bucket-blocks"), "bucket")
        .selectExpr(
            "*", f"{block_sql} AS own", f"explode({paired_blocks_sql}) AS other"
        )
        .selectExpr(
            "bucket",
            "least(own, other) AS low_block",
            "greatest(own, other) AS high_block",
            "own > other AS is_high",
            *key_cols,
        )
    )


def group_by_tile(assignments: DataFrame) -> DataFrame:
    """Return one row per tile, collecting the non-key columns into ``members``, low block first."""
    value_cols = [
        name for name in assignments.columns if name not in (*TILE_KEY, "is_high")
    ]
    members = sort_array(collect_list(struct("is_high", *value_cols)))
    return assignments.groupBy(*TILE_KEY).agg(members.alias("members"))


def generate_tile_pairs(batches: Batches) -> Iterator[Pairing]:
    """Yield each grouped tile's member pairs, within its single block or across its two blocks."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for start, stop in chunk_bounds(sizes**2, PAIRS_PER_BATCH):
            tiles = batch.slice(start, stop - start)
            offsets = sizes_to_offsets(sizes[start:stop])
            members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
            tile_indices = offsets_to_segment_ids(offsets)
            member_indices = np.arange(len(members))
            is_high = members["is_high"].to_numpy(zero_copy_only=False)
            is_single_block = (
                tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
            )[tile_indices]
            tile_ends = offsets[1:][tile_indices]
            n_high = reduce_segments(np.add, is_high.astype(int), offsets)[tile_indices]
            pair_counts = np.where(
                is_single_block,
                tile_ends - member_indices - 1,
                np.where(is_high, 0, n_high),
            )
            left = np.repeat(member_indices, pair_counts)
            right = concat_ranges(tile_ends - pair_counts, pair_counts)
            yield Pairing(tiles, members, tile_indices, left, right)
