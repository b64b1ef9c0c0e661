"""Queries that run each corpus operator on a full input table with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.llm.decontamination import contamination_report
from tonegauge.llm.exact_dedup import find_exact_duplicates
from tonegauge.llm.html_text import extract_main_text
from tonegauge.llm.jaccard_join import JaccardJoin
from tonegauge.llm.labelled import is_held_out, training_labels
from tonegauge.llm.mixing import Mixture, cycled_weights
from tonegauge.llm.quality import QualityClassifier
from tonegauge.llm.repeats import RepeatIndex
from tonegauge.llm.token_counts import count_tokens
from tonegauge.llm.toxicity import ToxicityClassifier
from tonegauge.llm.vocabularies import Vocabulary
from tonegauge.operators.frames import repartition_small_scan
from tonegauge.sources.tables import parquet_scan, table_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_CUTOFF = 0.5
TOXICITY_CUTOFF = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return parquet_scan(spark, table_path(data_dir, table))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at Jaccard >= 0.75 on five-word shingles."""
    return JaccardJoin(read(spark, data_dir, "documents")).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination status and closest match."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return contamination_report(docs, benchmark)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and summarize removals per document."""
    deduplicated = RepeatIndex(
        read(spark, data_dir, "documents")
    ).remove_later_occurrences()
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over the token limit."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), Vocabulary.read(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = repartition_small_scan(
        read(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
    )
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    classifier = QualityClassifier.fit(docs, training_labels(labels, "quality"))
    scored = _select_texts(docs).select("doc_id", classifier.score().alias("score"))
    return _add_prediction(scored, QUALITY_CUTOFF)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a classifier trained without the held-out labels."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    classifier = ToxicityClassifier.fit_to_documents(
        docs, training_labels(labels, "toxic")
    )
    scored = _select_texts(docs).select("doc_id", classifier.score().alias("score"))
    return _add_prediction(scored, TOXICITY_CUTOFF)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read(spark, data_dir, "documents")).drop("in_history")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words allocated from each document in the standard mixture."""
    return standard_mixture(read(spark, data_dir, "documents")).allocation()


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with source weights cycling 3, 1, 2, a 150% word budget and a 2-epoch cap."""
    return Mixture(docs, cycled_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def _select_texts(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select("doc_id", "text"), "doc_id")


def _add_prediction(scored: DataFrame, cutoff: float) -> DataFrame:
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
