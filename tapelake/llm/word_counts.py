"""Counting every word, bigram and trigram of a corpus for Kneser-Ney, in little more space than the corpus takes.

An n-gram's ``count`` is the number of different words that it follows, as in the lower orders of a four-gram model, so
copies of a passage add nothing to it. A text is read as a ring of its words and two boundary marks, which makes every
n-gram the context of the next word. A word's symbol is a 40-bit hash beside its language, so there is no vocabulary.

Each occurrence of a bigram travels once, with the words before and after it, to the bigram's shard. That settles the
bigram's count and those of all its trigrams. Most n-grams occur in one place only. They get no row, and are tallied on
their context instead: an n-gram of the corpus that has no row has a count of 1 and one follower with a count of 1.
Only a bigram that is so common that it is split over several shards has rows that need to be summed afterwards.
Bigrams are worked off in waves, each of which frees its shuffle files before the next begins.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, shiftleft

from tapelake.folders import staging_scope
from tapelake.llm.arrays import lengths_to_bounds, factorize, mix64, run_bounds
from tapelake.llm.blocks import BLOCK_SCHEMA, Shards
from tapelake.llm.frames import CachedBroadcast, num_partitions_for, settle
from tapelake.llm.kneser_ney import HashArray, count_keys, find_count_threshold
from tapelake.llm.texts import CACHED_BYTES, TextBatch, Words, iter_text_chunks
from tapelake.operators.versions import union_all, union_labelled
from tapelake.session import shuffle_partitions

SYMBOL_BITS = 40
BOUNDARY_MARKS = 2
# An n-gram's symbols, newest first.
WORD_COLUMNS = ["word0", "word1", "word2"]
# Of the longer n-grams that continue one: the sum of their counts, and how many have a count of one, two and more.
SUCCESSOR_COUNT_COLUMNS = ["total", "once", "twice", "often"]
# An n-gram with so many occurrences always gets a row, so that scoring can keep it near the texts.
HIGH_USAGE_THRESHOLD = 256

_HASH_MASK = 2**SYMBOL_BITS - 1
_LOW_32_MASK = 2**32 - 1
_SHIFTS = (0, 24, 12)
_SALTS = mix64(np.arange(4)).view(np.int64).tolist()
_COUNT_COLUMNS = ["count", "uses", *SUCCESSOR_COUNT_COLUMNS]
_WORD_COUNT_COLUMNS = ["word0", *_COUNT_COLUMNS]
_WORD_SCHEMA = ", ".join(f"{name} long" for name in _WORD_COUNT_COLUMNS)
_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in ["length", *WORD_COLUMNS, *_COUNT_COLUMNS]),
        "is_split boolean",
        BLOCK_SCHEMA,
    ]
)

_BYTES_PER_WORD = 6
_RECORDS_PER_CHUNK = 300_000
_PIECES_PER_SHARD = 4
_SAMPLE_FRACTION = 1 / 32
_SAMPLES_PER_PIECE = 256
_MAX_SPLIT_BIGRAMS = 2**22


@dataclass(frozen=True)
class Rings:
    """The ``symbols`` of texts, each text's between two of ``bounds``. A text without words has none."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, names: pa.Array, languages: Sequence[str]) -> "Rings":
        numbers = (
            pc.index_in(names, pa.array(languages, names.type))
            .to_numpy()
            .astype(np.int64)
        )
        marks = BOUNDARY_MARKS * (words.counts > 0)
        symbols = np.insert(
            words.hashes.view(np.int64) & _HASH_MASK,
            np.repeat(words.bounds[1:], marks),
            0,
        )
        symbols ^= np.repeat(
            mix64(numbers).view(np.int64) & _HASH_MASK | numbers << SYMBOL_BITS,
            words.counts + marks,
        )
        return cls(symbols, lengths_to_bounds(words.counts + marks))

    def history(self, length: int) -> list[np.ndarray]:
        """The symbols of the n-gram that ends at each place, newest first."""
        edges = np.unique(self.bounds)
        history = [self.symbols]
        for _ in range(length - 1):
            history.append(np.roll(history[-1], 1))
            history[-1][edges[:-1]] = history[-2][edges[1:] - 1]
        return history


class NgramCounts(NamedTuple):
    """Staged rows of n-grams, each with its ``WORDS``, its ``count`` and its raw ``uses``.

    Words and bigrams have their ``FOLLOWERS``, and trigrams those of their context. ``words`` has a row for every word,
    and ``bigrams`` a table for each wave.
    """

    words: DataFrame
    bigrams: list[DataFrame]
    trigrams: DataFrame


def ngram_keys(history: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit key for each n-gram. A word's or a bigram's wave is its key's remainder by the number of waves."""
    shifted = (
        symbols << shift for symbols, shift in zip(history, _SHIFTS, strict=False)
    )
    return reduce(np.bitwise_xor, shifted) ^ _SALTS[len(history)]


def get_wave_indices(keys: np.ndarray, wave: int, waves: int) -> np.ndarray:
    """The places of the wave's keys. NumPy divides by one number several times faster than it takes remainders."""
    return np.flatnonzero(keys - keys // waves * waves == wave)


def ngram_key(length: int) -> Column:
    """What ``ngram_keys`` gives for a row's newest words."""
    shifted = (
        shiftleft(word, shift)
        for word, shift in zip(WORD_COLUMNS[:length], _SHIFTS, strict=False)
    )
    return reduce(lambda key, word: key.bitwiseXOR(word), shifted, lit(_SALTS[length]))


def count_ngrams(
    docs: DataFrame,
    languages: Sequence[str],
    pieces: CachedBroadcast,
    text_bytes: int,
    waves: int,
    shard_size: int,
) -> NgramCounts:
    """Count the n-grams of every ``text`` in its ``lang``. A task gets about ``shard_size`` occurrences, given the
    ``pieces`` from ``bigram_pieces``.
    """
    records = max(
        text_bytes // _BYTES_PER_WORD // waves,
        shard_size * shuffle_partitions(docs.sparkSession),
    )
    counter = _Counter(
        languages, waves, Shards.for_records(records, shard_size), pieces
    )
    tallies, bigrams, trigrams = zip(
        *(_count_wave(docs, counter, wave) for wave in range(waves)), strict=True
    )
    words = counter.word_shards.each(
        union_all(tallies), len(_WORD_COUNT_COLUMNS), _build_word_table, _WORD_SCHEMA
    )
    return NgramCounts(settle(words), list(bigrams), union_all(trigrams))


@staging_scope()
def _count_wave(docs: DataFrame, counter: "_Counter", wave: int) -> list[DataFrame]:
    """Blocks of what the wave's bigrams add to their words, and its bigrams and trigrams."""
    blocks = docs.select("text", "lang").mapInArrow(
        lambda batches: counter.blocks(batches, wave), BLOCK_SCHEMA
    )
    # Unless another wave needs the space, what the shards found is read where it is instead of being condensed.
    is_last = wave == counter.waves - 1
    found = settle(
        counter.shards.each(blocks, 4, counter.tally, _SCHEMA), result=is_last
    )
    joined = settle(
        _merge_salted_counts(settle(found.filter("is_split").drop("shard", "block"))),
        result=is_last,
    )

    of_joined = (
        joined.filter("length = 2")
        .select(*WORD_COLUMNS[:2], "count", "uses")
        .mapInArrow(counter.row_tallies, BLOCK_SCHEMA)
    )
    tallies = found.select("shard", "block").dropna().union(of_joined)
    if counter.waves > 1:
        tallies = counter.shards.each(
            tallies, len(_WORD_COUNT_COLUMNS), counter.word_blocks, BLOCK_SCHEMA
        )
    ngrams = found.filter("NOT is_split").select(joined.columns).union(joined)
    tables = [
        tallies,
        ngrams.filter("length = 2").drop("length", "word2"),
        ngrams.filter("length = 3").drop("length"),
    ]
    return tables if is_last else [settle(rows, result=True) for rows in tables]


def _merge_salted_counts(pieces: DataFrame) -> DataFrame:
    """The finished rows of split bigrams and of their trigrams, from each shard's ``count`` and ``uses``."""
    trigrams = (
        pieces.filter("length = 3")
        .groupBy(WORD_COLUMNS)
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )
    bigrams = _sum_partial_counts(
        [
            pieces.filter("length = 2").drop(*SUCCESSOR_COUNT_COLUMNS),
            _to_follower_counts(trigrams, 3),
        ],
        2,
    )
    contexts = bigrams.select(
        col("word0").alias("word1"),
        col("word1").alias("word2"),
        *SUCCESSOR_COUNT_COLUMNS,
    )
    trigrams = trigrams.filter(f"count > 1 OR uses >= {HIGH_USAGE_THRESHOLD}").join(
        contexts, WORD_COLUMNS[1:]
    )
    return union_labelled("length", {2: bigrams, 3: trigrams})


def _to_follower_counts(ngrams: DataFrame, length: int) -> DataFrame:
    """What each n-gram adds to the ``FOLLOWERS`` of its context."""
    context = (
        col(older).alias(name)
        for name, older in zip(WORD_COLUMNS, WORD_COLUMNS[1:length], strict=False)
    )
    shares = (
        "count AS total",
        "int(count = 1) AS once",
        "int(count = 2) AS twice",
        "int(count > 2) AS often",
    )
    return ngrams.select(*context, *map(expr, shares))


def _sum_partial_counts(shares: Iterable[DataFrame], length: int) -> DataFrame:
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return union_all(shares).groupBy(WORD_COLUMNS[:length]).agg(*sums)


def estimate_bigram_splits(
    docs: DataFrame, languages: Sequence[str], shard_size: int
) -> HashArray:
    """Over how many shards to split each bigram that would crowd one. No count depends on this rough survey."""
    piece_size = num_partitions_for(shard_size, _PIECES_PER_SHARD)
    of_places = min(_SAMPLES_PER_PIECE / (piece_size * _SAMPLE_FRACTION), 1)

    def bigrams(texts: TextBatch, names: pa.Array) -> np.ndarray:
        keys = ngram_keys(Rings.of(Words(texts), names, languages).history(2))
        return keys[np.random.default_rng(len(keys)).random(len(keys)) < of_places]

    pieces = ceil(col("count") / (_SAMPLE_FRACTION * of_places) / piece_size)
    surveyed = count_keys(docs.sample(_SAMPLE_FRACTION, seed=0), bigrams)
    crowded = settle(surveyed.withColumn("count", pieces).filter("count > 1"))
    return HashArray.collect(
        crowded.filter(
            col("count") >= find_count_threshold(crowded, _MAX_SPLIT_BIGRAMS)
        ),
        "count",
    )


@dataclass(frozen=True)
class _Counter:
    """The two sides of a wave's shuffle. A record has a trigram's three symbols, and in a fourth number how often it
    was seen after a word, above 32 bits of that word.
    """

    languages: Sequence[str]
    waves: int
    shards: Shards
    pieces: CachedBroadcast

    @property
    def word_shards(self) -> Shards:
        """Enough shards for the word tallies of all waves together."""
        return Shards(self.shards.bits + (self.waves - 1).bit_length())

    def blocks(
        self, batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        held = []
        for rows, texts in iter_text_chunks(batches, CACHED_BYTES):
            history = Rings.of(Words(texts), rows["lang"], self.languages).history(4)
            own = get_wave_indices(ngram_keys(history[1:3]), wave, self.waves)
            held.append(np.stack([symbols[own] for symbols in history]))
            if sum(some.shape[1] for some in held) >= _RECORDS_PER_CHUNK:
                yield from self._packed(held)
        if held:
            yield from self._packed(held)

    def _packed(self, held: list[np.ndarray]) -> list[pa.RecordBatch]:
        """Empty the list into blocks. A split bigram is dealt by the word before it, so its shards' counts add up."""
        after, second, first, before = records = np.hstack(held)
        held.clear()
        # Roughly sorted, equal records meet and are sent once, and the blocks compress better.
        rough = (
            first << 48 | (second & 0xFFFF) << 32 | (3 * after + before) & _LOW_32_MASK
        )
        records = records.take(_argsort_by_high_bits(rough), axis=1)
        runs = run_bounds(*records)
        after, second, first, before = records.take(runs[:-1], axis=1)
        keys = ngram_keys([second, first])
        before = before & _LOW_32_MASK
        pieces = self.pieces.value.get(keys, 1)
        split = np.flatnonzero(pieces > 1)
        keys[split] += before[split] % pieces[split].astype(np.int64)
        return self.shards.pack(
            mix64(keys), first, second, after, np.diff(runs) << 32 | before
        ).to_batches()

    def tally(
        self, first: np.ndarray, second: np.ndarray, after: np.ndarray, seen: np.ndarray
    ) -> pa.Table:
        uses, before = seen >> 32, seen & _LOW_32_MASK
        bigram_keys, bigrams = np.unique_inverse(ngram_keys([second, first]))
        trigram_keys, trigrams = np.unique_inverse(
            bigrams << SYMBOL_BITS | after & _HASH_MASK
        )
        contexts = (trigram_keys.view(np.uint64) >> SYMBOL_BITS).view(np.int64)
        is_split = self.pieces.value.get(bigram_keys, 1) > 1

        longer = _aggregate_ngram_counts(trigrams, before, uses)
        with_row = np.flatnonzero(
            (longer["count"] > 1)
            | (longer["uses"] >= HIGH_USAGE_THRESHOLD)
            | is_split[contexts]
        )
        pairs = _aggregate_ngram_counts(bigrams, before, uses)
        followers = dict(
            zip(
                SUCCESSOR_COUNT_COLUMNS,
                _count_followers(contexts, longer["count"], len(bigram_keys)),
                strict=True,
            )
        )
        followers["is_split"] = is_split
        is_single = (
            (followers["total"] == 1)
            & (pairs["uses"] < HIGH_USAGE_THRESHOLD)
            & ~is_split
        )
        whole = _take_rows(pairs, np.flatnonzero(~is_split))
        tables = [
            _rows(
                _take_rows(pairs | followers, np.flatnonzero(~is_single)), second, first
            ),
            _rows(
                _take_rows(longer, with_row)
                | _take_rows(followers, contexts[with_row]),
                after,
                second,
                first,
            ),
            self._word_tallies(
                second[whole["record"]],
                first[whole["record"]],
                whole["count"],
                whole["uses"],
            ),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def row_tallies(
        self, bigrams: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in bigrams:
            yield from self._word_tallies(
                *(column.to_numpy() for column in batch.columns)
            ).to_batches()

    def _word_tallies(
        self, newer: np.ndarray, older: np.ndarray, counts: np.ndarray, uses: np.ndarray
    ) -> pa.Table:
        """Blocks of what finished bigrams add to the numbers of their two words."""
        symbols, places = factorize(np.concatenate([newer, older]))
        newer, older = places.astype(np.int64).reshape(2, -1)
        own = (np.bincount(newer, share, len(symbols)) for share in (None, uses))
        return self.shards.pack(
            symbols, symbols, *own, *_count_followers(older, counts, len(symbols))
        )

    def word_blocks(self, *tallies: np.ndarray) -> pa.Table:
        symbols, *totals = _sum_by_word(*tallies)
        return self.word_shards.pack(symbols, symbols, *totals)


def _count_followers(
    contexts: np.ndarray, counts: np.ndarray, size: int
) -> list[np.ndarray]:
    """The ``FOLLOWERS`` of ``size`` numbered contexts, from the context and the count of each n-gram."""
    by_count = np.bincount(
        contexts + size * (np.minimum(counts, 3) - 1), minlength=3 * size
    ).reshape(3, size)
    return [np.bincount(contexts, counts, size).astype(np.int64), *by_count]


def _sum_by_word(symbols: np.ndarray, *shares: np.ndarray) -> list[np.ndarray]:
    """Sum what bigrams add to their words. Sorted, the words compress better."""
    distinct, places = np.unique_inverse(symbols)
    return [
        distinct,
        *(np.bincount(places, share).astype(np.int64) for share in shares),
    ]


def _build_word_table(*tallies: np.ndarray) -> pa.Table:
    return pa.table(_sum_by_word(*tallies), _WORD_COUNT_COLUMNS)


def _aggregate_ngram_counts(
    ngrams: np.ndarray, before: np.ndarray, uses: np.ndarray
) -> dict[str, np.ndarray]:
    """The count and uses of each of the numbered n-grams that the records hold, and one ``record`` that holds it."""
    preceded = np.sort(ngrams << 32 | before)
    counts = np.bincount(preceded[run_bounds(preceded)[:-1]] >> 32)
    record = np.empty(len(counts), np.int64)
    record[ngrams] = np.arange(len(ngrams))
    return {
        "record": record,
        "count": counts,
        "uses": np.bincount(ngrams, uses).astype(np.int64),
    }


def _take_rows(
    columns: dict[str, np.ndarray], places: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values.take(places) for name, values in columns.items()}


def _rows(columns: dict[str, np.ndarray], *history: np.ndarray) -> pa.Table:
    columns = columns | {
        name: symbols[columns["record"]]
        for name, symbols in zip(WORD_COLUMNS, history, strict=False)
    }
    zeros = np.zeros(len(columns["count"]), np.int64)
    names = [*WORD_COLUMNS, *_COUNT_COLUMNS, "is_split"]
    return pa.table(
        {"length": zeros + len(history)}
        | {name: columns.get(name, zeros) for name in names}
    )


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """With each key's place in its low bits, a plain sort gives the order several times faster than ``argsort``."""
    low = 2 ** len(keys).bit_length() - 1
    return np.sort(keys & ~low | np.arange(len(keys))) & low
