"""Language identification with one character n-gram model per language."""

import math
import sys
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tapelake.folders import staging_scope
from tapelake.llm.arrays import lengths_to_bounds, segment_sums
from tapelake.llm.frames import CachedBroadcast, once, settle
from tapelake.llm.kneser_ney import (
    LANGUAGE_SHIFT,
    KeyLayout,
    count_keys,
    estimate,
    language_bits,
    collect_languages,
)
from tapelake.llm.scoring import NgramReader, Scorer
from tapelake.llm.texts import TextBatch
from tapelake.operators.quantiles import exact_quantiles

UNDETERMINED = "und"

_GAP = 1
_SHARPNESSES = [2.0**power for power in range(-4, 4)]
# Below roughly this many characters, a text's cross-entropy reflects sampling noise more than content.
_SHORT_TEXT = 200


@dataclass(frozen=True)
class _Alphabet:
    """Lookup tables mapping each code point to its symbol and to whether it is a letter."""

    symbols: np.ndarray
    is_letter: np.ndarray

    def read(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded symbols and each text's bounds, collapsing consecutive separators into one ``_GAP``.

        A text with no letters produces no symbols.
        """
        padded_texts = [f" {text.decode(errors='replace')} " for text in texts]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        bounds = lengths_to_bounds([len(text) for text in padded_texts])
        symbols = self.symbols.take(code_points)
        keep_mask = symbols != _GAP
        keep_mask[1:] |= symbols[:-1] != _GAP
        keep_mask[bounds[:-1]] = True
        keep_mask &= np.repeat(
            np.logical_or.reduceat(self.is_letter.take(code_points), bounds[:-1]),
            np.diff(bounds),
        )
        return symbols[keep_mask], lengths_to_bounds(segment_sums(keep_mask, bounds))


@cache
def _alphabet(bits: int) -> _Alphabet:
    """Map letters and marks to their lowercase code point, wrapped to fit in ``bits``, and the rest to ``_GAP``."""
    characters = list(map(chr, range(sys.maxunicode + 1)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    symbols = np.full(len(characters), _GAP, np.uint32)
    code_points = np.flatnonzero((categories == "L") | (categories == "M"))
    lowercase = np.array([ord(characters[code].lower()[0]) for code in code_points])
    half_range = 1 << bits - 1
    symbols[code_points] = np.where(
        lowercase < half_range, lowercase, half_range + lowercase % half_range
    )
    return _Alphabet(symbols, categories == "L")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the language whose Kneser-Ney character model gives a text the lowest cross-entropy.

    ``limits`` maps each language to its median cross-entropy (bits per character) and the maximum excess allowed for
    a long text. ``sharpness`` is the inverse temperature of the softmax that converts entropies to probabilities.
    """

    languages: Sequence[str]
    reading: NgramReader
    scorer: Scorer
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    sharpness: float = 1.0

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        *,
        order: int = 4,
        false_rejections: float = 0.001,
        max_broadcast_bytes: int = 64 * 2**20,
    ) -> "LanguageIdentifier":
        """Train on the full ``text`` of every row with a ``lang`` and at least one letter, including duplicate rows.

        Rejection thresholds are calibrated by two-fold cross-validation, targeting a per-language false rejection
        rate of ``false_rejections``. A language with too few distinct texts to appear in both folds rejects only
        texts that score worse than a uniform baseline. N-grams are never pruned; ``max_broadcast_bytes`` only
        controls how the models are distributed for scoring (see ``scoring.Scorer``).
        Raises an error if there are more than 1024 languages.
        """
        layout = KeyLayout(order)
        labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        languages = collect_languages(labelled)
        alphabet = CachedBroadcast(docs.sparkSession, _alphabet(layout.bits))

        def extract_ngrams(texts: TextBatch) -> tuple:
            symbols, bounds = alphabet.value.read(texts)
            return (
                layout.ngrams(symbols, bounds),
                bounds,
                {"characters": np.diff(bounds)},
            )

        def build_language_keys(texts: TextBatch, labels: pa.Array) -> np.ndarray:
            ngrams, bounds, _ = extract_ngrams(texts)
            return ngrams | language_bits(labels, languages, bounds)

        def build_identifier(counts: DataFrame) -> "LanguageIdentifier":
            estimates = estimate(
                counts, layout, 2**layout.bits, modified=False, min_count=1
            )
            variants = [
                language_id << LANGUAGE_SHIFT for language_id in range(len(languages))
            ]
            scorer = Scorer.of(estimates, variants, max_broadcast_bytes)
            return cls(
                languages,
                NgramReader(extract_ngrams, "characters long", ["text"]),
                scorer,
            )

        # Assign folds by text hash so duplicates can't leak between training and calibration data.
        with_fold = labelled.withColumn("half", pmod(xxhash64("text"), lit(2)))
        folds = [with_fold.filter(col("half") == fold_id) for fold_id in (0, 1)]
        counts_0, counts_1 = (
            settle(count_keys(fold, build_language_keys)) for fold in folds
        )
        identifier = build_identifier(
            counts_0.union(counts_1).groupBy("key").agg(F.sum("count").alias("count"))
        )
        if not languages:
            return identifier
        with staging_scope():
            held_out = (
                build_identifier(counts_1)
                ._fits(folds[0])
                .union(build_identifier(counts_0)._fits(folds[1]))
            )
            return identifier._calibrated(
                held_out, false_rejections, float(layout.bits)
            )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` in bits per character, and ``rejected``.

        Predictions depend only on ``text``, and ties go to the first language in sorted order. A text is rejected
        when even its best language fits too poorly to be reliable. Null texts, texts with no letters, and all texts
        if no language was trained, are rejected as ``und`` with score 0 and a null cross-entropy. Texts are not
        truncated, and every row is returned, including duplicates. Existing columns with the output names are
        overwritten. Empty input produces empty output.
        """
        languages = lit(list(self.languages)).cast("array<string>")
        limits = lit([list(self.limits[language]) for language in self.languages]).cast(
            "array<array<double>>"
        )

        def predict(fit: Column) -> Column:
            min_entropy = array_min(fit.entropies)
            best_index = (array_position(fit.entropies, min_entropy) - 1).cast("int")
            baseline = get(limits, best_index)[0]
            threshold = get(limits, best_index)[1]
            return struct(
                coalesce(get(languages, best_index), lit(UNDETERMINED)).alias(
                    "lang_pred"
                ),
                coalesce(
                    exp(-_softmax_loss(fit, min_entropy, self.sharpness)), lit(0.0)
                ).alias("score"),
                min_entropy.alias("cross_entropy"),
                coalesce(
                    _excess_entropy(min_entropy, baseline, fit.characters) > threshold,
                    lit(True),
                ).alias("rejected"),
            )

        return self._fitted(docs, predict)

    def _fitted(
        self, docs: DataFrame, build_result: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the fields of ``build_result(fit)`` as columns. ``fit`` is a struct with the number of ``characters``
        in ``text`` and its per-language ``entropies``, which are empty if the text has no letters.
        """

        def normalize_scores(scores: Column) -> Column:
            length = scores.characters
            entropies = when(
                length > 0, transform(scores.bits, lambda bits: bits / length)
            ).otherwise(array())
            return once(
                struct(length.alias("characters"), entropies.alias("entropies")),
                build_result,
            )

        return self.scorer.score(docs, self.reading, normalize_scores)

    def _fits(self, fold: DataFrame) -> DataFrame:
        return settle(
            self._fitted(fold, lambda fit: struct(fit.alias("fit"))).select(
                "lang", "half", "fit"
            )
        )

    def _calibrated(
        self, held_out: DataFrame, false_rejections: float, uniform_entropy: float
    ) -> "LanguageIdentifier":
        fit = col("fit")
        label_entropy = get(
            fit.entropies,
            (array_position(lit(self.languages), col("lang")) - 1).cast("int"),
        )
        in_both_folds = (
            held_out.groupBy("lang")
            .agg((F.min("half") < F.max("half")).alias("in_both"))
            .filter("in_both")
        )
        fits = held_out.filter(
            col("lang").isin([row.lang for row in in_both_folds.collect()])
        ).withColumn("own", label_entropy)
        # Round so that tasks can pre-aggregate equal values before the quantile shuffles.
        medians = settle(
            exact_quantiles(
                fits.withColumn("own", F.round("own", 4)),
                ["lang"],
                "own",
                {"usual": 0.5},
            )
        )
        excess = (
            ceil(_excess_entropy(col("own"), col("usual"), fit.characters) * 10_000)
            / 10_000
        )
        with_excess = fits.join(broadcast(medians), "lang").withColumn("excess", excess)
        thresholds = exact_quantiles(
            with_excess, ["lang", "usual"], "excess", {"allowed": 1 - false_rejections}
        )
        spreads = with_excess.groupBy("lang").agg(
            count("*").alias("texts"), avg(F.abs("excess")).alias("spread")
        )
        limits = dict.fromkeys(self.languages, (uniform_entropy, 0.0))
        language_stats = thresholds.join(spreads, "lang").collect()
        if not language_stats:
            return replace(self, limits=limits)
        limits |= {
            row.lang: (row.usual, _rejection_threshold(row, false_rejections))
            for row in language_stats
        }
        losses = fits.agg(
            *(
                avg(_softmax_loss(fit, col("own"), sharpness))
                for sharpness in _SHARPNESSES
            )
        ).first()
        return replace(
            self, limits=limits, sharpness=_SHARPNESSES[np.argmin(np.round(losses, 6))]
        )


def _rejection_threshold(stats: Row, false_rejections: float) -> float:
    """Return the empirical threshold, extrapolating an exponential tail if the sample is too small for the rate."""
    expected_count = stats.texts * false_rejections
    return (
        stats.allowed - stats.spread * math.log(expected_count)
        if 0 < expected_count < 1
        else stats.allowed
    )


def _excess_entropy(entropy: Column, baseline: Column, num_chars: Column) -> Column:
    """Return the bits per character above the baseline, scaled down for short texts."""
    return (entropy - baseline) * sqrt(num_chars / (num_chars + _SHORT_TEXT))


def _softmax_loss(fit: Column, entropy: Column, sharpness: float) -> Column:
    """Return the negative log probability of the language with this entropy, under a softmax over all languages."""
    scale = sharpness * sqrt(fit.characters)
    min_entropy = array_min(fit.entropies)
    sum_exp = aggregate(
        fit.entropies, lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
    )
    return scale * (entropy - min_entropy) + log(sum_exp)
