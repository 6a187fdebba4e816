"""Conversations as ordered lists of turns, split into parts of bounded length.

A turns table has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Null roles and texts are
treated as empty strings. Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate
rows are kept as repeated turns, and all rows with a null ``conv_id`` form one conversation.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapelake.llm.frames import num_partitions_for, settle
from tapelake.operators.ordering import with_distributed_position
from tapelake.session import shuffle_partitions

TURNS_PER_PART = 1024
DIGEST_BYTES = 16

_SLICE_BYTES = 2**19


def conversation() -> Column:
    """Return a null-safe join key named ``conversation`` that wraps ``conv_id`` in a struct."""
    return struct("conv_id").alias("conversation")


def short_digest(value: Column) -> Column:
    """Return a SHA-256 digest truncated to ``DIGEST_BYTES``, enough to make collisions negligible in any corpus."""
    return substring(unhex(sha2(value, 256)), 1, DIGEST_BYTES)


def turn_digest(turn: Column) -> Column:
    """Return a digest that uniquely identifies a turn's role and text."""
    return short_digest(
        concat_ws(":", length(turn["role"]), turn["role"], turn["text"])
    )


def split_into_parts(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Split each conversation into parts of at most ``turns_per_part`` turns.

    Returns one row per part, with ``conv_id``, ``part``, ``n_parts`` and the ordered ``turns``. Nearly all
    conversations fit in a single part, numbered 0. Longer ones are ranked across tasks, so even a heavily skewed
    conversation is never collected in one task. The texts of each part must fit in a task's memory.
    """
    if turns_per_part < 1:
        raise ValueError(f"A part needs at least one turn, got {turns_per_part}")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    entry = struct(col("turn").cast("long").alias("turn"), role, text).alias("entry")
    rows = turns.select(col("conv_id").cast("long"), entry).select(
        conversation(), "entry"
    )
    assigned = rows.withColumns(
        {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    )

    oversized = settle(
        rows.groupBy("conversation").count().where(col("count") > turns_per_part)
    )
    if not oversized.isEmpty():
        ranked = with_distributed_position(
            rows.join(oversized, "conversation"), ["conversation"], ["entry"]
        )
        part_exprs = (
            f"(position - 1) div {turns_per_part}",
            f"(count - 1) div {turns_per_part} + 1",
        )
        assigned = assigned.join(oversized, "conversation", "left_anti").union(
            ranked.selectExpr(*rows.columns, *part_exprs)
        )
    # Use a single struct key so that repartition and groupBy see the same key and share one shuffle.
    keyed = assigned.select(
        struct("conversation.conv_id", "part", "n_parts").alias("key"), "entry"
    )
    parts = keyed.repartition(shuffle_partitions(turns.sparkSession), "key").groupBy(
        "key"
    )
    return parts.agg(sort_array(collect_list("entry")).alias("turns")).select(
        "key.*", "turns"
    )


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], output_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, with output schema ``output_ddl``. Deserializes one small slice at a time."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [result for row in batch.to_pylist() for result in func(row)], schema
            )

    return df.mapInArrow(map_batches, output_ddl)


def joined_sha256(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    text_col: str,
    separator: str = "",
) -> DataFrame:
    """Return the hex SHA-256 of each key's texts, sorted by ``order_col`` and concatenated with ``separator``.

    The digest is returned in ``text_col``. Hashing is sequential, so all rows for a key stream through one task, but
    they are never all loaded into memory at once.
    """
    schema = df.select(*key_cols, text_col).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    get_key = itemgetter(*key_cols)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, group in groupby(
            (row for batch in slice_batches(batches) for row in batch.to_pylist()),
            get_key,
        ):
            first_row = next(group)
            digest = hashlib.sha256(first_row[text_col].encode())
            for row in group:
                digest.update((separator + row[text_col]).encode())
            buffer.append(first_row | {text_col: digest.hexdigest()})
            if len(buffer) * digest.digest_size >= _SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer = []
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, order_col)
        .select(*key_cols, text_col)
        .mapInArrow(hash_groups, schema)
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices small enough to deserialize."""
    for batch in batches:
        step = num_partitions_for(
            len(batch), num_partitions_for(batch.nbytes, _SLICE_BYTES)
        )
        for start in range(0, len(batch), step):
            yield batch.slice(start, step)
