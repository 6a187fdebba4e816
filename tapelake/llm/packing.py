"""Bin packing of document chunks into training sequences, with little padding and no further splitting."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tapelake.llm.cutting_stock import Pattern, plan_patterns
from tapelake.llm.frames import settle
from tapelake.operators.ordering import with_distributed_position

_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"], pa.int64()
    )
)


def pack(chunks: DataFrame, *, capacity: int = 2048, grain: int = 8) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``. Chunks within a sequence are contiguous.

    Lengths are rounded up to multiples of ``grain`` and counted. A cutting-stock plan for that histogram determines
    how many sequences use each pattern of lengths, and chunks of each length fill its slots in rank order. Only the
    histogram and the plan pass through the driver, and their sizes depend only on ``capacity / grain``.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Ties are broken by a hash of all
    columns, so sequences mix documents and don't depend on partitioning. Duplicate chunks each get a slot, and empty
    input produces empty output. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    if capacity % grain:
        raise ValueError(f"The grain {grain} doesn't divide the capacity {capacity}")
    chunks = chunks.drop("sequence_id", "offset")
    chunk_struct = struct("*")
    size = ceil(col("length") / grain).alias("size")
    sized_chunks = settle(
        chunks.select(
            chunk_struct.alias("piece"), size, xxhash64(chunk_struct).alias("luck")
        )
    )
    size_counts = dict(
        sized_chunks.groupBy("size").count().limit(capacity // grain + 1).collect()
    )
    if not all(
        size is not None and 0 < size * grain <= capacity for size in size_counts
    ):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    slots = pa.Table.from_pylist(
        list(_slots(plan_patterns(size_counts, capacity // grain))), _SLOT_SCHEMA
    )

    rank = col("position") - 1
    assigned = with_distributed_position(sized_chunks, ["size"], ["luck"]).join(
        broadcast(chunks.sparkSession.createDataFrame(slots)), "size"
    )
    assigned = assigned.filter((rank >= col("first_rank")) & (rank < col("end_rank")))
    assigned = assigned.withColumn(
        "sequence_id",
        expr("first_sequence + (position - 1 - first_rank) div per_sequence"),
    )
    end_offset = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "position")
    )
    return assigned.select(
        "piece.*", "sequence_id", (end_offset - col("piece.length")).alias("offset")
    )


def assemble_sequences(
    packed: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its chunks' concatenated ``ids`` and their ``lengths``, in offset order.

    A sequence is padded to ``capacity`` with ``pad_id`` unless its length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("used")
    )
    pad_length = (
        when(bit_count("used") == 1, 0).otherwise(capacity - col("used")).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("pieces.length").alias("lengths"),
    )


def _slots(plan: Sequence[tuple[Pattern, int]]) -> Iterator[dict]:
    """Yield the range of chunk ranks assigned to each size in each pattern."""
    first_sequence, next_rank = 0, Counter()
    for pattern, num_sequences in plan:
        for size, per_sequence in pattern.items():
            first_rank, next_rank[size] = (
                next_rank[size],
                next_rank[size] + num_sequences * per_sequence,
            )
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (size, first_rank, next_rank[size], per_sequence, first_sequence),
                    strict=True,
                )
            )
        first_sequence += num_sequences
