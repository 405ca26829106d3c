"""Shuffle many small records by shard in compressed blocks (parcels) rather than one row each.

Shuffling one row per word would move several times the size of the corpus. Once byte-transposed
and compressed, a record takes little more space than its hash.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from fareloom.llm.batches import Batches, map_batches, map_text_batches, run_offsets
from fareloom.session import get_shuffle_partitions

PARCELS_SCHEMA = "address int, parcel binary"
SEND_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class Sharding:
    """Sharded map-reduce over records of ``dtype``, whose ``shard`` field is below ``n_shards``.

    A task writes blocks for at most ``fan_out`` shuffle keys (``address``) at a time. With more
    shards than that, each key initially covers a range of shards, which further shuffles split up.
    This keeps blocks large at any scale. ``combine`` is a map-side combiner that can reduce the
    number of records before each shuffle.
    """

    dtype: np.dtype
    n_shards: int
    combine: Callable[["Sharding", np.ndarray], np.ndarray]
    fan_out: int = 4096

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to shard ids using their upper 32 bits."""
        return (hashes >> 32) * np.uint64(self.n_shards) >> 32

    def map_and_reduce(
        self,
        texts_df: DataFrame,
        map_fn: Callable[[pa.RecordBatch], np.ndarray],
        reduce_fn: Callable[[np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Map batches of ``texts_df`` to records, then reduce each shard to rows of ``schema``."""
        n_partitions = get_shuffle_partitions(texts_df.sparkSession)
        strides = [1]
        while strides[0] * self.fan_out < self.n_shards:
            strides.insert(0, strides[0] * self.fan_out)

        def map_to_blocks(docs: pa.RecordBatch) -> dict:
            return self._wrap(map_fn(docs), strides[0])

        def reduce_shard(shard: pa.Table) -> pa.Table:
            return pa.table(reduce_fn(self._unwrap(shard["parcel"].to_pylist())))

        blocks_df = map_text_batches(
            texts_df, map_to_blocks, PARCELS_SCHEMA, SEND_BUFFER_BYTES
        )
        for stride, next_stride in zip(strides, strides[1:]):
            salt = spark_partition_id() % math.ceil(
                n_partitions * stride / self.n_shards
            )
            shuffled_df = blocks_df.repartition("address", salt).sortWithinPartitions(
                "address"
            )
            blocks_df = map_batches(
                shuffled_df, partial(self._relay, next_stride), PARCELS_SCHEMA
            )
        shards = blocks_df.repartitionById(n_partitions, "address").groupBy("address")
        return shards.applyInArrow(reduce_shard, schema)

    def _wrap(self, records: np.ndarray, stride: int) -> dict:
        records = self.combine(self, records)
        shuffle_keys = (records["shard"] // stride).astype(
            np.min_scalar_type(self.n_shards // stride)
        )
        order = np.argsort(shuffle_keys, kind="stable")
        rows = (
            records.view(np.uint8).reshape(-1, self.dtype.itemsize).take(order, axis=0)
        )
        offsets = run_offsets(shuffle_keys[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(rows[start:stop].T.tobytes())
            for start, stop in zip(offsets, offsets[1:])
        ]
        return {
            "address": shuffle_keys[order[offsets[:-1]]].astype(np.int32),
            "parcel": pa.array(blocks, pa.binary()),
        }

    def _unwrap(self, blocks: Iterable[bytes]) -> np.ndarray:
        decompressed = map(zstandard.ZstdDecompressor().decompress, blocks)
        byte_planes = [
            np.frombuffer(raw, np.uint8).reshape(self.dtype.itemsize, -1)
            for raw in decompressed
        ]
        rows = np.empty(
            (sum(part.shape[1] for part in byte_planes), self.dtype.itemsize), np.uint8
        )
        return (
            np.concatenate([part.T for part in byte_planes], out=rows)
            .view(self.dtype)
            .ravel()
        )

    def _relay(self, stride: int, batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for batch in batches:
            for block in batch["parcel"].to_pylist():
                buffer.append(block)
                n_bytes += len(block)
                if n_bytes >= SEND_BUFFER_BYTES:
                    yield pa.record_batch(self._wrap(self._unwrap(buffer), stride))
                    buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(self._wrap(self._unwrap(buffer), stride))
