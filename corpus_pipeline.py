"""Pipeline that turns raw documents into a manifest of packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema, regardless of
column names or null values. Text is never truncated, identical rows are kept or dropped together, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tapelake.folders import scratch_folder, staging_scope
from tapelake.llm.decontamination import drop_contaminated
from tapelake.llm.jaccard import drop_near_duplicates
from tapelake.llm.language import LanguageIdentifier
from tapelake.llm.lines import drop_common_lines
from tapelake.llm.plans import held_out, packing_manifest, table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus languages.

    The identifier is trained on documents that have a ``lang`` label and aren't held out. Without training data, every
    document containing a letter is kept. If two languages tie, the first one's threshold applies.
    """
    identifier = LanguageIdentifier.train(docs.filter(~held_out()))
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identifier.identify(_wrap_in_struct(docs))
        .filter(~col("rejected"))
        .select("doc.*")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in at least three documents, and drop documents that become blank.

    Each such line is kept in the document with the highest ``doc_id``. Rows sharing an id count as one document.
    ``n_chars`` is recomputed for modified text. Documents with no removed lines are unchanged, even if null or empty.
    """
    is_modified = col("n_dropped") > 0
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    cleaned_df = drop_common_lines(_wrap_in_struct(docs)).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    return cleaned_df.select(
        when(is_modified, updated_doc).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a 2048-token sequence. Null text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each stage's output as Parquet in the checkpoint directory."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        path = (folder / name).path
        with staging_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid name collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))
