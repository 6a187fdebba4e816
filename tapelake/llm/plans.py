"""Predefined reports over a directory containing the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each report applies one operator to a full table and reduces its texts and ids to counts and digests, which can be
stored and compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tapelake.folders import scratch_folder
from tapelake.llm.decontamination import find_contamination
from tapelake.llm.jaccard import cluster_near_duplicates
from tapelake.llm.language import LanguageIdentifier
from tapelake.llm.lines import drop_common_lines
from tapelake.llm.packing import pack
from tapelake.llm.passages import remove_repeated_passages
from tapelake.llm.perplexity import filter_by_perplexity
from tapelake.llm.ranking import score_quality
from tapelake.llm.templates import extract_main_text
from tapelake.llm.tokens import tokenize_into_pieces
from tapelake.llm.warc import Archive

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_GOOD_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag rows in the 20% holdout set, which is excluded from training and used for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False)).alias(
        "held_out"
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, its perplexity, and whether it passes both filters."""
    return filter_by_perplexity(table(spark, data_dir, "documents"))


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on labels outside the holdout set. Scores of 0.3 or more count as good."""
    train_labels = table(spark, data_dir, "labels").filter(~held_out())
    scores = score_quality(
        table(spark, data_dir, "documents"), train_labels, score_at_cut=_GOOD_SCORE
    )
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        col("kept").cast("int").alias("predicted"),
        "dropped_share",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and report a digest of the item ids."""
    matches = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC in the shared folder, read them back and report each record's type and payload digest."""
    archive = Archive.write(
        table(spark, data_dir, "pages"), scratch_folder(spark, "warc").path
    )
    return archive.read().select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, at 85% Jaccard similarity on four-word shingles."""
    clusters = cluster_near_duplicates(
        table(spark, data_dir, "documents"), words=4, percent=85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document piece is placed when packed into 2048-token training sequences."""
    return packing_manifest(table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces with a CRC-32 of their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_path,
        end_id=END_OF_DOCUMENT,
        max_length=SEQUENCE_TOKENS,
        by_word=True,
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(with_checksums, capacity=SEQUENCE_TOKENS)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents, and report each document's drop count and remaining-text digest."""
    kept_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return drop_common_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", kept_digest
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, and report each document's removed byte count and remaining-text digest.

    Also counts the words in repeated passages of more than 50 words, to surface those below the byte threshold.
    """
    docs = table(spark, data_dir, "documents")
    return remove_repeated_passages(
        docs, whole_characters=False, report_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the documents outside the holdout set."""
    docs = table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.train(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )
