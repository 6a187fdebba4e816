"""Exact substring deduplication: remove long repeated byte strings from a corpus using bounded-size suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the minimum hash of its substrings of a
quarter of that length, so equal windows have equal anchors. Adjacent windows usually share an anchor, and such a run is
a *segment*. Segments are partitioned by anchor, which puts all copies of a window in one suffix array. Identical
segments are deduplicated before sorting and weighted by their count. Segments whose anchor occurs once are skipped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tapelake.folders import staging_scope
from tapelake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from tapelake.llm.blocks import BLOCK_SCHEMA, Shards
from tapelake.llm.frames import (
    ROW_KEY_SCHEMA,
    once,
    num_partitions_for,
    row_key,
    settle,
    join_results,
)
from tapelake.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tapelake.llm.texts import TextBatch, Words, iter_text_chunks, map_texts

_SEGMENT_KEY = ["anchor", "digest"]
_MATCH_SCHEMA = "anchor long, digest long, first long, last long"
_WINDOWS_PER_PASS = 2**15
_FINGERPRINTS_PER_TASK = 1_000_000


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    whole_characters: bool = True,
    report_words: int | None = None,
    array_bytes: int = 2**17,
) -> DataFrame:
    """Remove repeated passages, adding ``n_bytes``, the removed ``spans`` and the remaining bytes as ``kept``.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs at another position in any row's
    UTF-8 text, including its own. All occurrences are removed, even the first. Substrings may overlap but never cross
    texts. Spans are maximal and half-open, ``[start, end)``. With ``whole_characters``, they shrink to character
    boundaries so that ``kept`` can be cast to a string. ``array_bytes`` is the target size of one suffix array and
    doesn't affect the result.

    A passage of many short words can be shorter than ``min_bytes``. If ``report_words`` is set, a word-level search
    also runs, and ``n_repeated_words`` counts the words in repeated sequences of that length, ignoring whitespace.

    Null and empty texts have zero bytes. Each text is loaded in full and must fit in a task's memory. Duplicate rows
    count as repeated text, ids are ignored, and empty input gives empty output. Existing columns with the same names as
    the new ones are overwritten.
    """
    texts = docs.select(row_key(), "text")
    matches = _find_repeated_spans(texts, min_bytes, array_bytes)
    if report_words:
        matches = settle(
            matches.join(
                _count_repeated_words(texts, report_words, array_bytes), "row", "full"
            )
        )

    def remove_batch_spans(texts: TextBatch, spans: pa.Array) -> dict:
        pairs = zip(texts, spans.to_pylist(), strict=True)
        removed, kept = zip(
            *(
                _remove_spans(text, row_spans or [], whole_characters)
                for text, row_spans in pairs
            ),
            strict=True,
        )
        return {"n_bytes": np.diff(texts.bounds), "spans": removed, "kept": kept}

    def build_result(row_matches: Column) -> Column:
        schema = (
            "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
        )
        result = map_texts(remove_batch_spans, schema, "text", row_matches["spans"])
        if report_words:
            return once(
                result,
                lambda col: col.withField(
                    "n_repeated_words", coalesce(row_matches["words"], lit(0))
                ),
            )
        return result

    return join_results(docs, row_key(), matches, build_result)


@staging_scope()
def _find_repeated_spans(texts: DataFrame, width: int, array_bytes: int) -> DataFrame:
    """Return the ``spans`` covering repeated substrings of ``width`` bytes, for each ``row`` that has any."""
    segments = settle(_split_into_segments(texts, width))
    matches = _find_repeated_windows(texts, segments, width, array_bytes)
    # A segment has at most ``width`` windows, so its first and last repeated windows cover every byte between them.
    start = F.col("start") + F.col("first")
    end = F.col("start") + F.col("last") + width
    row_spans = (
        segments.join(matches, _SEGMENT_KEY)
        .groupBy("row")
        .agg(collect_set(array(start, end)).alias("spans"))
    )
    return settle(row_spans, result=True)


def _count_repeated_words(texts: DataFrame, width: int, array_bytes: int) -> DataFrame:
    """Count the ``words`` in repeated sequences of ``width`` words, for each ``row`` that has any."""

    def encode_words(texts: TextBatch) -> dict:
        # Only the first byte of each word's code has its high bit set, so matches have the same word alignment.
        words = Words(texts)
        codes = (words.hashes & 0x7F7F7F7F | 0x80).astype("<u4")
        return {
            "codes": [
                text_codes.tobytes()
                for text_codes in np.split(codes, words.bounds[1:-1])
            ]
        }

    encoded = texts.withColumn(
        "text", map_texts(encode_words, "codes binary", "text")["codes"]
    )
    positions_expr = "flatten(transform(spans, span -> sequence((span[0] + 3) div 4, span[1] div 4 - 1)))"
    row_spans = _find_repeated_spans(encoded, 4 * width, array_bytes)
    return row_spans.selectExpr(
        "row", f"bigint(size(array_distinct({positions_expr}))) AS words"
    )


def _split_into_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per segment with its ``anchor``, content ``digest``, ``row``, ``start`` and ``length``.

    ``recurs`` flags segments that contain their anchor more than once. Only these can contain the same window twice.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches):
            changes, anchors, recurrences = _find_anchor_changes(texts.data, width)
            window_ends = np.maximum(texts.bounds[1:] - width + 1, texts.bounds[:-1])
            splits = np.union1d(changes, np.concatenate([texts.bounds, window_ends]))
            segment_counts = -(-np.diff(splits) // width)
            splits = np.append(
                np.repeat(splits[:-1], segment_counts)
                + width * concat_ranges(0, segment_counts),
                splits[-1],
            )
            text_indices = np.searchsorted(texts.bounds, splits[:-1], "right") - 1
            in_bounds = splits[:-1] < window_ends[text_indices]
            starts = splits[:-1][in_bounds]
            ends = splits[1:][in_bounds] + width - 1
            text_indices = text_indices[in_bounds]
            data, spans = memoryview(texts.data), zip(
                starts.tolist(), ends.tolist(), strict=True
            )
            digests = np.array(
                [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans],
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[
                        np.searchsorted(changes, starts, "right") - 1
                    ].view(np.int64),
                    "digest": digests.view(np.int64),
                    "row": rows["row"].take(text_indices),
                    "start": starts - texts.bounds[text_indices],
                    "length": ends - starts,
                    "recurs": np.less(
                        *np.searchsorted(recurrences, [starts, ends - width], "right")
                    ),
                }
            )

    return texts.mapInArrow(
        split_batches,
        f"anchor long, digest long, {ROW_KEY_SCHEMA}, start long, length long, recurs boolean",
    )


def _find_anchor_changes(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the anchors at those offsets, and the offsets where one
    occurrence of the anchor has just left the sliding window while another remains.
    """
    anchor_bytes = max(1, width // 4)
    changes = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    recurrences = [np.empty(0, np.int64)]
    # Consecutive passes overlap by one window.
    for start in range(0, len(data) - width + 1, _WINDOWS_PER_PASS):
        min_hashes = hashes = _substring_hashes(
            data[start : start + _WINDOWS_PER_PASS + width], anchor_bytes
        )
        for step in _doubling_steps(1, width - anchor_bytes + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        run_starts = run_bounds(min_hashes)[int(start > 0) : -1]
        changes.append(start + run_starts)
        anchors.append(min_hashes[run_starts])
        recurrences.append(
            start + 1 + np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[1:])
        )
    return np.concatenate(changes), np.concatenate(anchors), np.concatenate(recurrences)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``width`` bytes."""
    initial_width = min(width, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - initial_width + 1]
        & np.uint64(2 ** (8 * initial_width) - 1)
    )
    for step in _doubling_steps(initial_width, width):
        prefix_hashes = hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step))
        prefix_hashes ^= prefix_hashes >> 32
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
    return hashes


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from ``current_width`` to ``target_width`` by pairwise merges."""
    while current_width < target_width:
        yield min(current_width, target_width - current_width)
        current_width *= 2


def _find_repeated_windows(
    texts: DataFrame, segments: DataFrame, width: int, array_bytes: int
) -> DataFrame:
    """Return the offsets of the ``first`` and ``last`` repeated window in each distinct segment that has one.

    An anchor with more than ``array_bytes`` of distinct segments is split across several suffix arrays. Each array
    then also emits a fingerprint per distinct window, and fingerprints emitted by multiple arrays count as repeats too.
    """
    representative = F.min(struct("row", "start", "length", "recurs")).alias("example")
    distinct_segments = segments.groupBy(_SEGMENT_KEY).agg(
        count("*").alias("copies"), representative
    )
    distinct_segments = settle(
        distinct_segments.select(*_SEGMENT_KEY, "copies", "example.*")
    )
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("long")).alias("uses")
    anchors = distinct_segments.groupBy("anchor").agg(
        occurrences, F.sum("length").alias("bytes")
    )
    anchors = settle(anchors.filter("uses > 1").drop("uses"))
    is_split = F.col("bytes") > array_bytes
    total_bytes, split_bytes = anchors.agg(
        F.sum("bytes"), F.sum(when(is_split, F.col("bytes")))
    ).first()
    shards = Shards.for_records(split_bytes, _FINGERPRINTS_PER_TASK)

    salt = pmod("digest", ceil(F.col("bytes") / array_bytes))
    array_id = pmod(
        xxhash64("anchor", salt), lit(num_partitions_for(total_bytes, array_bytes))
    ).alias("array")
    request = struct(
        array_id, *_SEGMENT_KEY, "copies", is_split.alias("split"), "start", "length"
    )
    requests = (
        distinct_segments.join(anchors, "anchor")
        .groupBy("row")
        .agg(collect_list(request).alias("orders"))
    )
    schema = (
        "array long, anchor long, digest long, copies long, split boolean, bytes binary"
    )
    extracted = texts.join(settle(requests), "row").mapInArrow(
        _extract_segment_bytes, schema
    )

    def search_group(segments: pa.Table) -> pa.Table:
        return _search_segments(segments, width, shards)

    results = settle(
        extracted.groupBy("array").applyInArrow(
            search_group, f"{_MATCH_SCHEMA}, {BLOCK_SCHEMA}"
        )
    )
    fingerprint_blocks = results.filter(F.col("block").isNotNull()).select(
        "shard", "block"
    )
    cross_array_matches = shards.each(
        fingerprint_blocks, 4, _match_fingerprints, _MATCH_SCHEMA
    )
    matches = (
        results.filter(F.col("block").isNull())
        .select(cross_array_matches.columns)
        .union(cross_array_matches)
    )
    return settle(
        matches.groupBy(_SEGMENT_KEY).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode each text's segment requests (``orders``) and add the ``bytes`` that each one refers to."""
    for rows, texts in iter_text_chunks(batches):
        requests = pa.RecordBatch.from_struct_array(rows["orders"].flatten())
        starts = (
            np.repeat(texts.bounds[:-1], rows["orders"].value_lengths())
            + requests["start"].to_numpy()
        )
        data, spans = texts.data.tobytes(), zip(
            starts.tolist(), requests["length"].to_pylist(), strict=True
        )
        segment_bytes = pa.array(
            [data[start : start + length] for start, length in spans], pa.binary()
        )
        yield requests.drop_columns(["start", "length"]).append_column(
            "bytes", segment_bytes
        )


def _search_segments(segments: pa.Table, width: int, shards: Shards) -> pa.Table:
    """Build one suffix array over the segments and return its matches, plus fingerprint blocks for split anchors."""
    texts = TextBatch(segments["bytes"].combine_chunks())
    anchors, digests, copies, is_split = (
        segments[name].to_numpy() for name in (*_SEGMENT_KEY, "copies", "split")
    )
    suffixes = sort_suffixes(texts.data, width)
    # Adjacent suffixes whose common prefix covers a full window get the same id.
    window_ids = np.empty(len(suffixes), np.int64)
    window_ids[suffixes] = np.cumsum(
        common_prefix_lengths(texts.data, suffixes, width) < width
    )

    starts = concat_ranges(texts.bounds[:-1], np.diff(texts.bounds) - width + 1)
    segment_ids = parent_indices(texts.bounds)[starts]
    window_ids = window_ids[starts]
    offsets = starts - texts.bounds[segment_ids]
    is_repeated = np.bincount(window_ids, copies[segment_ids])[window_ids] > 1
    matches = _build_match_table(
        anchors[segment_ids[is_repeated]],
        digests[segment_ids[is_repeated]],
        offsets[is_repeated],
    )

    to_emit = np.flatnonzero(is_split[segment_ids])
    to_emit = np.sort(to_emit[np.unique(window_ids[to_emit], return_index=True)[1]])
    fingerprints = (
        _substring_hashes(texts.data, width)[starts[to_emit]]
        if len(to_emit)
        else np.empty(0, np.uint64)
    )
    blocks = shards.pack(
        fingerprints,
        fingerprints,
        anchors[segment_ids[to_emit]],
        digests[segment_ids[to_emit]],
        offsets[to_emit],
    )
    return pa.concat_tables([matches, blocks], promote_options="default")


def _match_fingerprints(
    prints: np.ndarray, anchors: np.ndarray, digests: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    sort_order = np.lexsort([prints, anchors])
    group_sizes = np.diff(run_bounds(prints[sort_order], anchors[sort_order]))
    duplicates = sort_order[np.repeat(group_sizes > 1, group_sizes)]
    duplicates = duplicates[
        np.lexsort([offsets[duplicates], digests[duplicates], anchors[duplicates]])
    ]
    return _build_match_table(
        anchors[duplicates], digests[duplicates], offsets[duplicates]
    )


def _build_match_table(
    anchors: np.ndarray, digests: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one ``_MATCH_SCHEMA`` row per segment from repeated windows grouped by segment and sorted by offset."""
    bounds = run_bounds(anchors, digests)
    first, last = bounds[:-1], bounds[1:] - 1
    return pa.table(
        [anchors[first], digests[first], offsets[first], offsets[last]],
        [*_SEGMENT_KEY, "first", "last"],
    )


def _remove_spans(
    text: bytes, spans: list[list[int]], whole_characters: bool
) -> tuple[list[tuple[int, int]], bytes]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    removed_spans, kept_chunks, position = [], [], 0
    for start, end in merged:
        while whole_characters and start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while whole_characters and start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            removed_spans.append((start, end))
            kept_chunks.append(text[position:start])
            position = end
    return removed_spans, b"".join([*kept_chunks, text[position:]])
