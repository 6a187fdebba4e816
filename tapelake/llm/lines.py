"""Cross-document line deduplication, with incremental document inserts and deletes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    when,
)

from tapelake.llm.arrays import run_bounds
from tapelake.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from tapelake.llm.frames import (
    ROW_KEY_SCHEMA,
    CachedBroadcast,
    num_partitions_for,
    row_key,
    settle,
    join_results,
    remove_at_indices,
)
from tapelake.llm.texts import TextBatch, iter_text_chunks

_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high long, low long, doc_id long",
    "counts": "high long, low long, documents long, owner long",
    "filters": "shard long, state binary",
}
_LINE_SCHEMA = f"high long, low long, doc_id long, {ROW_KEY_SCHEMA}, line int"
_MAX_LOAD = 0.9
_MAX_LAYERS = 4
_PROBES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LineRule:
    """A line is *common* if its key has at least ``min_chars`` code points and occurs in at least ``min_docs`` docs.

    The key is the line with ASCII whitespace stripped and A-Z lowercased, identified by a 128-bit hash.
    Each shard's filter has ``buckets`` buckets of eight bytes.
    """

    min_chars: int = 20
    min_docs: int = 3
    buckets: int = 2**13


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. ``insert`` and ``delete`` return a new index.

    ``references`` maps each key to its documents. ``counts`` stores each key's document count and its owner, the
    largest document id. ``filters`` holds cuckoo filters of the common keys, split into as many ``shards`` as needed,
    so most lines skip the join with ``counts``. The index never modifies texts, so deleting a document gives exactly
    the same result as never inserting it. Each update writes only a delta, tracked by ``layers``. Deltas are compacted
    every few updates so a long history doesn't slow the index down.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    rule: LineRule
    shards: int = 1
    common_keys: int = 0
    layers: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, rule: LineRule = LineRule()) -> LineIndex:
        return cls(
            **{
                name: spark.createDataFrame([], schema).limit(0)
                for name, schema in _TABLE_SCHEMAS.items()
            },
            rule=rule,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``."""
        metadata = spark.read.parquet(f"{path}/about").first().asDict()
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(
            **tables,
            shards=metadata.pop("shards"),
            common_keys=metadata.pop("common_keys"),
            rule=LineRule(**metadata),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index can't be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = asdict(self.rule) | {
            "shards": self.shards,
            "common_keys": self.common_keys,
        }
        self.counts.sparkSession.createDataFrame(
            pa.Table.from_pylist([metadata])
        ).write.parquet(f"{path}/about")

    def insert(self, docs: DataFrame) -> LineIndex:
        """Index the documents' lines. Rows that share an id count as one document, and inserts are idempotent.

        Rows with a null id are ignored. To replace a document's text, delete the document first.
        """
        input_refs = (
            _extract_lines(docs, self.rule)
            .filter(col("doc_id").isNotNull())
            .select(*_KEY_COLUMNS, "doc_id")
        )
        existing_refs = self.references.join(docs.select("doc_id"), "doc_id", "semi")
        new_refs = settle(
            input_refs.distinct().join(existing_refs, input_refs.columns, "anti")
        )
        increments = new_refs.groupBy(_KEY_COLUMNS).agg(
            count("*").alias("gain"), F.max("doc_id").alias("newest")
        )
        previous_count = coalesce("documents", lit(0))
        changes = increments.join(
            self.counts.join(increments, _KEY_COLUMNS, "semi"), _KEY_COLUMNS, "left"
        ).select(
            *_KEY_COLUMNS,
            (previous_count + col("gain")).alias("documents"),
            greatest("owner", "newest").alias("owner"),
            previous_count.alias("before"),
        )
        return self._changed(self.references.unionByName(new_refs), changes)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``. Unknown, null and duplicate ids are safe to pass."""
        doc_ids = settle(docs.select("doc_id").distinct())
        deleted_refs = self.references.join(doc_ids, "doc_id", "semi")
        decrements = settle(
            deleted_refs.groupBy(_KEY_COLUMNS).agg(count("*").alias("loss"))
        )
        references = self.references.join(doc_ids, "doc_id", "anti").select(
            self.references.columns
        )
        remaining = references.join(decrements, _KEY_COLUMNS, "semi").groupBy(
            _KEY_COLUMNS
        )
        remaining = remaining.agg(
            count("*").alias("documents"), F.max("doc_id").alias("owner")
        )
        changes = decrements.join(remaining, _KEY_COLUMNS, "left").fillna(
            {"documents": 0}
        )
        return self._changed(
            references, changes.withColumn("before", col("documents") + col("loss"))
        )

    def deduplicate(
        self, docs: DataFrame, *, max_broadcast_bytes: int = 64 * 2**20
    ) -> DataFrame:
        """Remove each common line from ``text``, except in the document that owns it.

        Adds ``n_lines`` (the original line count) and ``n_dropped``, overwriting existing columns with those names.
        Lines are split and rejoined on ``\\n``. A null or empty text counts as one empty line and is left unchanged.
        Texts are not truncated. Every row is returned, indexed or not, and a row with a null id owns no lines.

        Filters totalling at most ``max_broadcast_bytes`` are broadcast; otherwise line keys are shuffled by shard.
        """
        filter_bytes = self.filters.agg(F.sum(length("state"))).first()[0] or 0
        if filter_bytes <= max_broadcast_bytes:
            filters = {
                shard: CuckooFilter(self.rule.buckets, state)
                for shard, state in self.filters.collect()
            }
            candidates = _extract_lines(
                docs,
                self.rule,
                CachedBroadcast(
                    docs.sparkSession, _ShardedFilter(filters, self.shards)
                ),
            )
        else:
            lines = settle(_extract_lines(docs, self.rule))
            candidates = lines.join(self._probe_shards(lines), _KEY_COLUMNS)
        common_lines = self.counts.filter(col("documents") >= self.rule.min_docs)
        duplicates = candidates.join(common_lines, _KEY_COLUMNS).filter(
            ~col("doc_id").eqNullSafe(col("owner"))
        )
        duplicates_by_row = settle(
            duplicates.groupBy("row").agg(collect_set("line").alias("lines"))
        )

        def build_result(row_duplicates: Column) -> Column:
            text = coalesce("text", lit(""))
            deduplicated_text = array_join(
                remove_at_indices(split("text", "\n"), row_duplicates["lines"]), "\n"
            )
            num_newlines = octet_length(text) - octet_length(F.replace(text, lit("\n")))
            return struct(
                when(row_duplicates.isNull(), col("text"))
                .otherwise(deduplicated_text)
                .alias("text"),
                (num_newlines.cast("long") + 1).alias("n_lines"),
                coalesce(array_size(row_duplicates["lines"]), lit(0))
                .cast("long")
                .alias("n_dropped"),
            )

        return join_results(docs, row_key(), duplicates_by_row, build_result)

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Return the index with counts updated from ``before`` to ``documents``. Full filters are rebuilt at 2x size."""
        is_common, was_common = (
            col(name) >= self.rule.min_docs for name in ("documents", "before")
        )
        membership_delta = (is_common.cast("int") - was_common.cast("int")).alias(
            "turn"
        )
        changes = settle(changes.select(*self.counts.columns, membership_delta))
        counts = self.counts.join(changes, _KEY_COLUMNS, "anti").unionByName(
            changes.filter("documents > 0").drop("turn")
        )
        common_keys = self.common_keys + (changes.agg(F.sum("turn")).first()[0] or 0)
        layers = self.layers + 1
        if layers > _MAX_LAYERS:
            references = settle(references)
            counts = settle(counts)
            layers = 0
        index = replace(
            self,
            references=references,
            counts=counts,
            common_keys=common_keys,
            layers=layers,
        )
        shard_capacity = int(_MAX_LOAD * SLOTS_PER_BUCKET * self.rule.buckets)
        if common_keys <= self.shards * shard_capacity:
            return index._turned(changes.filter("turn != 0"))
        resharded = replace(
            index,
            filters=self.filters.limit(0),
            shards=num_partitions_for(2 * common_keys, shard_capacity),
        )
        return resharded._turned(counts.filter(is_common).withColumn("turn", lit(1)))

    def _turned(self, keys: DataFrame) -> LineIndex:
        """Return the index with updated shard filters: keys are added where ``turn`` is 1 and removed where it is -1."""
        buckets = self.rule.buckets

        def update_filter(
            shard_key: tuple, updates: pa.Table, stored_filter: pa.Table
        ) -> pa.Table:
            cuckoo = CuckooFilter(buckets, *stored_filter["state"].to_pylist())
            hashes = updates["low"].to_numpy()
            deltas = updates["turn"].to_numpy()
            cuckoo.remove(hashes[deltas < 0])
            cuckoo.add(hashes[deltas > 0])
            return pa.table(
                {"shard": [shard_key[0].as_py()], "state": [cuckoo.state()]}
            )

        updates_by_shard = keys.select(self._shard(), "low", "turn").groupBy("shard")
        filters = updates_by_shard.cogroup(self.filters.groupBy("shard")).applyInArrow(
            update_filter, _TABLE_SCHEMAS["filters"]
        )
        return replace(self, filters=settle(filters))

    def _probe_shards(self, lines: DataFrame) -> DataFrame:
        """Return the distinct keys that pass their shard's filter. Keys are salted and filters replicated per salt."""
        buckets = self.rule.buckets
        num_salts = num_partitions_for(lines.count(), self.shards * _PROBES_PER_TASK)

        def probe_filter(keys: pa.Table, stored_filter: pa.Table) -> pa.Table:
            cuckoo = CuckooFilter(buckets, *stored_filter["state"].to_pylist())
            return keys.select(_KEY_COLUMNS).filter(
                cuckoo.contains(keys["low"].to_numpy())
            )

        salted_keys = lines.select(
            *_KEY_COLUMNS, self._shard(), pmod("low", lit(num_salts)).alias("lane")
        ).distinct()
        salted_filters = self.filters.withColumn(
            "lane", explode(sequence(lit(0).cast("long"), lit(num_salts - 1)))
        )
        cogrouped = salted_keys.groupBy("shard", "lane").cogroup(
            salted_filters.groupBy("shard", "lane")
        )
        return settle(cogrouped.applyInArrow(probe_filter, "high long, low long"))

    def _shard(self) -> Column:
        return pmod("high", lit(self.shards)).alias("shard")


def drop_common_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Index a whole corpus and deduplicate it; see ``LineIndex.deduplicate``. Empty input produces empty output."""
    return LineIndex.empty(docs.sparkSession, rule).insert(docs).deduplicate(docs)


@dataclass(frozen=True)
class _ShardedFilter:
    """In-memory cuckoo filters, keyed by shard. An empty shard may have no filter."""

    filters: dict[int, CuckooFilter]
    shards: int

    def affirms(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        shard_ids = high % self.shards
        match_mask = np.zeros(len(high), bool)
        order = np.argsort(shard_ids)
        for start, end in pairwise(run_bounds(shard_ids[order])):
            if cuckoo := self.filters.get(shard_ids[order[start]]):
                match_mask[order[start:end]] = cuckoo.contains(low[order[start:end]])
        return match_mask


def _extract_lines(
    docs: DataFrame, rule: LineRule, prefilter: CachedBroadcast | None = None
) -> DataFrame:
    """Return a ``_LINE_SCHEMA`` row for each line that meets the minimum length and passes the optional prefilter."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            (high, low), (text_indices, line_indices) = _hash_lines(
                texts, rule.min_chars
            )
            lines = {
                "high": high,
                "low": low,
                **{name: rows[name].take(text_indices) for name in ("doc_id", "row")},
            }
            lines = pa.record_batch(lines | {"line": line_indices})
            yield (
                lines.filter(prefilter.value.affirms(high, low)) if prefilter else lines
            )

    return docs.select(col("doc_id").cast("long"), row_key(), "text").mapInArrow(
        extract_batches, _LINE_SCHEMA
    )


def _hash_lines(texts: TextBatch, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two 64-bit hash halves and the (text index, line index) of each line that meets ``min_chars``."""
    digests, positions = [], []
    for text_index, text in enumerate(texts):
        for line_index, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                digests.append(xxhash.xxh3_128_digest(key))
                positions += text_index, line_index
    return (
        np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T,
        np.array(positions, np.int32).reshape(-1, 2).T,
    )
