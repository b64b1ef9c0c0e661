"""Streaming jobs that ingest dated CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.metrics import total
from tonegauge.functions.ratings import binarize_label
from tonegauge.functions.text import digest
from tonegauge.operators.bayes import CLASSES, ClassStatistics, add_examples
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.layers import filter_valid_scores, filter_valid_ratings
from tonegauge.operators.models import TextModel
from tonegauge.operators.tfidf import tokenize_documents, with_vector_lengths
from tonegauge.schemas import RAW_COMMENTS, SCORE_FIELDS, SCORES
from tonegauge.session import cached
from tonegauge.sources.batch_tables import BatchTable, DeduplicatedTable
from tonegauge.streaming.steps import DeliveryJob

_MODEL_STATE_SCHEMA = (
    "term string, idf double, mass_0 double, mass_1 double, "
    "log_theta_0 double, log_theta_1 double, n_docs_0 bigint, n_docs_1 bigint"
)


class BronzeAppender(DeliveryJob):
    """Appends every record to the bronze table, evolving its schema as CSV headers add columns."""

    keep_extra = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bronze = BatchTable(
            spark, f"{root}/bronze", f"{RAW_COMMENTS}, load_date date"
        )

    def process_step(self, df: DataFrame, step_id: int) -> None:
        self.bronze.write(step_id, df)

    def result(self) -> DataFrame:
        paths = [self.bronze.folder(step_id) for step_id in self.bronze.batch_ids()]
        if not paths:
            return self.bronze.read()
        return self.spark.read.parquet(*paths, mergeSchema=True)


class SilverAppender(DeliveryJob):
    """Appends new texts with valid scores to the silver table. Existing rows are never updated.

    Each text keeps the most toxic rating from its earliest load. If that load spans several steps,
    only the first step containing the text is used.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"comment_text string, first_load_date date, {SCORE_FIELDS}"
        self.silver = DeduplicatedTable(spark, f"{root}/silver", schema)

    def process_step(self, df: DataFrame, step_id: int) -> None:
        negated_load_day = -F.unix_date("load_date")
        rating = F.struct(
            negated_load_day, F.col("load_date").alias("first_load_date"), *SCORES
        )
        texts = (
            filter_valid_scores(df)
            .groupBy("comment_text")
            .agg(F.max(rating).alias("rating"))
        )
        deduplicated = texts.select(
            "comment_text",
            *(f"rating.{name}" for name in ("first_load_date", *SCORES)),
            F.coalesce(digest("comment_text"), F.lit(b"")).alias("hash"),
        )
        self.silver.append(step_id, deduplicated)

    def result(self) -> DataFrame:
        return self.silver.read()


class ModelUpdater(DeliveryJob):
    """Incrementally updates per-class term weights from valid ratings, using a fixed vocabulary.

    Each step adds its term masses to the stored totals and writes a new model snapshot, so earlier
    records are never reread. ``model`` supplies the terms and IDF on the first run only.
    """

    def __init__(self, spark: SparkSession, root: str, model: TextModel):
        super().__init__(spark, root)
        self.models = BatchTable(spark, f"{root}/models", _MODEL_STATE_SCHEMA)
        if not self.models.has(0):
            zero_mass_cols = [F.lit(0.0).alias(f"mass_{c}") for c in CLASSES]
            self._store(
                0, model.coefficients.select("term", "idf", *zero_mass_cols), [0, 0]
            )
        self._vocabulary = TermIndex(self.models.scan([0]).select("term", "idf"))

    def process_step(self, df: DataFrame, step_id: int) -> None:
        previous_model = self.models.read_newest(before=step_id)
        previous_counts = previous_model.select("n_docs_0", "n_docs_1").first() or (
            0,
            0,
        )
        count_exprs = [
            F.count_if(binarize_label() == c).alias(f"count_{c}") for c in CLASSES
        ]
        texts = filter_valid_ratings(df).groupBy("comment_text").agg(*count_exprs)
        keys = (digest("comment_text").alias("text"), "count_0", "count_1")
        with cached(tokenize_documents(texts, "comment_text", *keys)) as documents:
            new_counts = documents.agg(total("count_0"), total("count_1")).first()
            docs_with_norms = with_vector_lengths(
                documents, self._vocabulary, "text", {"length": "idf"}
            )
            with cached(add_examples(previous_model, docs_with_norms)) as terms:
                self._store(
                    step_id,
                    terms,
                    [previous_counts[c] + new_counts[c] for c in CLASSES],
                )

    def result(self) -> DataFrame:
        return self.models.read_newest()

    def _store(self, step_id: int, terms: DataFrame, n_docs: list[int]) -> None:
        log_theta_cols = ClassStatistics.measure(terms, n_docs).log_thetas()
        doc_count_cols = [
            F.lit(n_docs[c]).cast("bigint").alias(f"n_docs_{c}") for c in CLASSES
        ]
        self.models.write(step_id, terms.select("*", *log_theta_cols, *doc_count_cols))
