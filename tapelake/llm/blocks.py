"""Utilities for shuffling billions of small integer records as compressed columnar blocks.

As a Spark row, a two-integer record takes about twice its size in shuffle files and a microsecond on each side of the
shuffle. A block packs all records from one input chunk for one shard, and Spark groups the blocks by shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tapelake.llm.arrays import run_bounds
from tapelake.llm.frames import num_partitions_for

BLOCK_SCHEMA = "shard long, block binary"


@dataclass(frozen=True)
class Shards:
    """A hash partitioner with ``2 ** bits`` shards. Each record has one 64-bit integer per column.

    Each chunk is split into at most ``2 ** hop_bits`` blocks, so blocks stay large regardless of the shard count. If
    there are more shards than that, records reach their target shard through additional shuffle stages.
    """

    bits: int
    hop_bits: int = 13

    @classmethod
    def for_records(cls, num_records: int | None, records_per_shard: int) -> "Shards":
        return cls(
            (num_partitions_for(num_records, records_per_shard) - 1).bit_length()
        )

    def pack(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.Table:
        """Pack records into ``BLOCK_SCHEMA`` rows, sharded by the low bits of their hashes."""
        shard_ids = hashes & (2**self.bits - 1)
        if self._relayed_bits:
            return _to_blocks(shard_ids >> self._relayed_bits, shard_ids, *columns)
        return _to_blocks(shard_ids, *columns)

    def each(
        self,
        blocks: DataFrame,
        num_columns: int,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard, passing its ``num_columns`` columns as signed integer arrays."""
        if not self._relayed_bits:
            return blocks.groupBy("shard").applyInArrow(
                lambda group: func(*_from_blocks(group, num_columns)), schema
            )
        next_hop = Shards(self._relayed_bits, self.hop_bits)

        def reshard(group: pa.Table) -> pa.Table:
            shard_ids, *columns = _from_blocks(group, num_columns + 1)
            return _to_blocks(
                shard_ids >> next_hop._relayed_bits,
                *([shard_ids] if next_hop._relayed_bits else []),
                *columns
            )

        salted_groups = blocks.withColumn(
            "lane", spark_partition_id() % 2**next_hop.bits
        ).groupBy("shard", "lane")
        return next_hop.each(
            salted_groups.applyInArrow(reshard, BLOCK_SCHEMA), num_columns, func, schema
        )

    @property
    def _relayed_bits(self) -> int:
        return max(self.bits - self.hop_bits, 0)


def _to_blocks(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    # Split each column into byte planes: the high-order planes are nearly constant and compress well.
    planes = np.zeros((8 * len(columns), len(order)), np.uint8)
    for col_index, column in enumerate(columns):
        values = column.take(order).astype("<i8", copy=False)
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        planes[8 * col_index : 8 * col_index + byte_width] = (
            values.view(np.uint8).reshape(-1, 8).T[:byte_width]
        )
    bounds = run_bounds(shard_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress_planes(planes[:, start:end], compressor)
        for start, end in pairwise(bounds)
    ]
    return pa.table(
        {
            "shard": shard_ids[bounds[:-1]].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _from_blocks(blocks: pa.Table, num_columns: int) -> np.ndarray:
    compressed_blocks = blocks["block"].to_pylist()
    record_counts = [
        zstandard.frame_content_size(block) // (8 * num_columns)
        for block in compressed_blocks
    ]
    columns = np.empty((num_columns, sum(record_counts), 8), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    for block, num_records in zip(compressed_blocks, record_counts, strict=True):
        planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            num_columns, 8, num_records
        )
        for byte in range(8):
            columns[:, start : start + num_records, byte] = planes[:, byte]
        start += num_records
    return columns.view("<i8")[:, :, 0]


def _compress_planes(planes: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress byte planes into a single Zstandard frame.

    The entropy coder restarts at each column so that hash columns don't skew its statistics.
    """
    stream = compressor.compressobj(size=planes.size)
    parts = []
    for start in range(0, len(planes), 8):
        parts += [
            stream.compress(planes[start : start + 8].ravel()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])
