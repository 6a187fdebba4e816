"""Detect and remove benchmark contamination in training documents using only built-in Spark functions."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tapelake.llm.frames import (
    num_partitions_for,
    row_key,
    settle,
    join_results,
    remove_at_indices,
)

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_START = f"(?<![^{_SEPARATORS}])(?=[^{_SEPARATORS}])"
_BYTES_PER_ENTRY = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted 0-based contaminated word positions) and the sorted matching ``item_ids``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Words are contaminated if
    they match ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or all of a shorter item.
    Windows are broadcast and joined by hash, and each match is verified against the actual words. A benchmark larger
    than ``max_broadcast_bytes`` is partitioned by hash, and the documents are scanned once per partition.

    Null texts and texts without words never match, in either input, and an empty benchmark matches nothing. An item
    with a null id still contaminates but is omitted from ``item_ids``; benchmark rows with the same id form one item.
    Texts are not truncated, and each row of ``docs`` is checked on its own text, regardless of ``doc_id``. Existing
    columns with the output names are overwritten. Empty input produces empty output.
    """
    windows = settle(_build_benchmark_windows(benchmark, window))
    entry_bytes = octet_length("phrase") + 8 * size("items") + _BYTES_PER_ENTRY
    total_bytes, widths = windows.agg(
        F.sum(entry_bytes), sort_array(collect_set("width"))
    ).first()
    num_partitions = num_partitions_for(total_bytes, max_broadcast_bytes)
    scans = [
        _find_window_matches(
            docs, windows.filter(pmod("hash", lit(num_partitions)) == i), widths
        )
        for i in range(num_partitions)
    ]
    matches = reduce(DataFrame.union, map(settle, scans))
    agg_exprs = (
        _sorted_union(collect_list(name)).alias(name) for name in ("places", "items")
    )
    matches_by_row = matches.groupBy("row").agg(*agg_exprs)

    def build_result(match: Column) -> Column:
        positions, item_ids = (
            coalesce(match[name], array()) for name in ("places", "items")
        )
        return struct(positions.alias("hit_words"), item_ids.alias("item_ids"))

    n_words = size(_split_words(coalesce("text", lit("")))).cast("long")
    return join_results(
        docs.withColumn("n_words", n_words), row_key(), matches_by_row, build_result
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no matches, unchanged."""
    return (
        _annotate_contamination(docs, benchmark, options)
        .filter(size("hit_words") == 0)
        .select("doc.*")
    )


def remove_contaminated_words(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``. All rows are kept; nulls stay null."""
    segments = split(concat(lit(" "), "text"), _WORD_START)
    cleaned = array_join(
        remove_at_indices(segments, transform("hit_words", lambda pos: pos + 1)), ""
    )
    text = when(size("hit_words") > 0, substr(cleaned, lit(2))).otherwise(col("text"))
    return (
        _annotate_contamination(docs, benchmark, options)
        .select(col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def _annotate_contamination(
    docs: DataFrame, benchmark: DataFrame, options: dict
) -> DataFrame:
    return find_contamination(
        docs.select("doc_id", "text", struct("*").alias("doc")), benchmark, **options
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{_SEPARATORS}]+"), "")


def _normalized_words() -> Column:
    return _split_words(
        translate("text", string.ascii_uppercase, string.ascii_lowercase)
    ).alias("words")


def _explode_window_starts(df: DataFrame) -> DataFrame:
    """Explode to one row per ``start`` offset of a sliding window of size ``width`` over ``words``."""
    max_start = size("words") - col("width")
    return df.withColumn(
        "start",
        explode(
            when((max_start >= 0) & (col("width") > 0), sequence(lit(0), max_start))
        ),
    )


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("width"))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a ``phrase``, with its ``hash``, ``width`` and the ``items`` containing it."""
    items = benchmark.select("item_id", _normalized_words()).withColumn(
        "width", least(size("words"), lit(window))
    )
    keys = (
        xxhash64(_window_words()).alias("hash"),
        array_join(_window_words(), " ").alias("phrase"),
        "width",
    )
    return (
        _explode_window_starts(items)
        .groupBy(*keys)
        .agg(collect_set("item_id").alias("items"))
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the matched word positions (``places``) and benchmark ``items`` for each ``row`` containing a window."""
    tokenized = docs.select(row_key(), _normalized_words()).withColumn(
        "width", explode(lit(widths).cast("array<int>"))
    )
    matched = _explode_window_starts(tokenized).join(
        broadcast(windows.drop("width")), xxhash64(_window_words()) == col("hash")
    )
    # Avoid an equality here: Spark would make it a second join key and compute it for every window in the corpus.
    verified = matched.filter(
        array_contains(array("phrase"), array_join(_window_words(), " "))
    )
    spans = collect_set(struct("start", "width"))
    positions = transform(
        spans, lambda span: sequence(span.start, span.start + span.width - 1)
    )
    item_ids = collect_set("items")
    return verified.groupBy("row").agg(
        _sorted_union(positions).alias("places"), _sorted_union(item_ids).alias("items")
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
