"""Repeatedly read the current rows of a write log subset without deduplicating the log each time.

Few keys are ever rewritten, so superseded writes are identified once, from the keys alone, and staged. Each later
pass is a scan that can filter first, then exclude those writes or subtract them from its counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    expr,
    pmod,
    when,
)

from tapelake.folders import stage
from tapelake.operators.outlines import build_span_prefilter
from tapelake.schemas import KEYS, TRADES

_WORD_BITS = 64
_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class LogSubset:
    """A subset of a log's ``writes``, plus the keys, timestamps and ``write_seq`` of those that are ``superseded``."""

    writes: DataFrame
    superseded: DataFrame

    @classmethod
    def of(cls, log: DataFrame, data_type: str, spans: DataFrame) -> LogSubset:
        """Select a superset of each ``symbol``'s timestamped writes from ``start_time`` to ``end_time`` (null is unbounded)."""
        prefilter, in_range = build_span_prefilter(spans)
        symbol_writes = log.join(prefilter, "symbol")
        selected = symbol_writes.filter(in_range)

        # A rewritten trade may have a different timestamp, whereas a book row's timestamp is part of its key.
        candidates = (
            _find_duplicate_candidates(symbol_writes, in_range)
            if data_type == TRADES
            else selected
        )
        superseded = _find_superseded_writes(
            candidates.withColumn("is_wanted", in_range), KEYS[data_type]
        ).filter("is_wanted")
        columns = dict.fromkeys([*KEYS[data_type], "ts", "write_seq"])
        return cls(
            selected.drop(*set(prefilter.columns) - {"symbol"}),
            stage(superseded.select(*columns)),
        )

    def standing(self, writes: DataFrame | None = None) -> DataFrame:
        """Exclude superseded rows from ``writes``, which defaults to all writes in this subset."""
        writes = self.writes if writes is None else writes
        return writes.join(
            self.superseded.select("write_seq"), "write_seq", "left_anti"
        )

    def fetch(self, write_refs: DataFrame) -> DataFrame:
        """Join the staged ``write_refs`` to their full log rows on ``write_seq``.

        A bitmap of the sequence numbers, taking just over one bit per write, filters out other writes before the join.
        """
        bitmap = stage(
            write_refs.groupBy(_bitmap_word("write_seq")).agg(
                bit_or(_bit("write_seq")).alias("bits")
            )
        )
        return write_refs.join(
            _filter_by_bitmap(self.writes, "write_seq", bitmap), "write_seq"
        )


def _find_superseded_writes(writes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all but the latest write per key. To avoid skew, compare within salt buckets, then across bucket maxima."""
    write_seq = col("write_seq")
    is_superseded = write_seq < F.max(write_seq).over(
        Window.partitionBy(*key_cols, "heat")
    )
    salted = writes.withColumn("heat", pmod(F.hash(write_seq), _SALT_BUCKETS))
    second_pass = salted.withColumn("heat", when(is_superseded, col("heat")))
    return second_pass.withColumn(
        "has_lost", col("heat").isNotNull() | is_superseded
    ).filter("has_lost")


def _find_duplicate_candidates(writes: DataFrame, in_range: Column) -> DataFrame:
    """Return all writes of duplicated trades that have a write matching ``in_range``. May include false positives.

    Ids are packed into bitmap words map-side, so one shuffled row covers up to 64 trades. An id written twice cancels
    out of its word's XOR. All ids in a word become candidates only if those duplicates don't account for its row count.
    """
    bit = _bit("agg_trade_id")
    present_bits = bit_or(bit)
    even_bits = present_bits.bitwiseXOR(bit_xor(bit))
    candidate_bits = when(
        count("*") == bit_count(present_bits) + bit_count(even_bits), even_bits
    ).otherwise(present_bits)
    bits = candidate_bits.bitwiseAND(bit_or(when(in_range, bit))).alias("bits")
    bitmap = (
        writes.groupBy(_bitmap_word("agg_trade_id"), "symbol")
        .agg(bits)
        .filter("bits != 0")
    )
    return _filter_by_bitmap(writes, "agg_trade_id", stage(bitmap))


def _filter_by_bitmap(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """Keep the rows whose ``id_col`` value is set in the bitmap."""
    joined = df.select("*", _bitmap_word(id_col)).join(
        bitmap, bitmap.drop("bits").columns
    )
    return joined.filter(col("bits").bitwiseAND(_bit(id_col)) != 0).drop("word", "bits")


def _bitmap_word(id_col: str) -> Column:
    return col(id_col).bitwiseAND(-_WORD_BITS).alias("word")


def _bit(id_col: str) -> Column:
    return expr(f"shiftleft(1L, int({id_col} & {_WORD_BITS - 1}))")
