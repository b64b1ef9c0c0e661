"""Prepare documents for corpus-wide operators and materialize their intermediate tables."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.operators.frames import repartition_small_scan
from tonegauge.session import new_scratch_dir
from tonegauge.sources.tables import write_table

# ASCII whitespace, for use inside a regex character class: space, tab, LF, VT, FF and CR.
WHITE_SPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Corpus:
    """A deterministic DataFrame with one row per ``doc_id``, plus its document and byte counts."""

    rows: DataFrame
    n_docs: int
    n_bytes: int

    @classmethod
    def of(cls, docs: "DataFrame | Corpus") -> "Corpus":
        """Build a corpus from a DataFrame with ``doc_id`` and ``text``, preserving other columns.

        Rows with a null id cannot be referenced and are dropped. Rows that share an id are
        deduplicated, keeping the one whose text sorts last. A plain file scan with no null or
        duplicate ids is used as is; any other input is materialized in the shared scratch directory.
        """
        if isinstance(docs, Corpus):
            return docs
        stats_by_id = docs.groupBy("doc_id").agg(
            F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
        )
        totals = stats_by_id.agg(
            F.count("doc_id"), F.sum("n_rows"), F.sum("n_bytes")
        ).first()
        n_docs, n_rows, n_bytes = (total or 0 for total in totals)
        if n_rows > n_docs:
            rows = docs.filter(F.col("doc_id").isNotNull()).select(
                F.struct("*").alias("row")
            )
            canonical_row = F.max_by(
                "row", F.struct(text_or_empty("row.text"), F.to_json("row"))
            )
            docs = (
                rows.groupBy("row.doc_id")
                .agg(canonical_row.alias("row"))
                .select("row.*")
            )
        return cls(
            docs if _is_file_scan(docs) else store(docs, "corpus"), n_docs, n_bytes
        )

    @property
    def texts(self) -> DataFrame:
        """``doc_id`` and non-null ``text``, in a row order that is stable across task retries."""
        texts = self.rows.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        repartitioned = repartition_small_scan(texts, "doc_id")
        return (
            texts
            if repartitioned is texts
            else repartitioned.sortWithinPartitions("doc_id")
        )

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the rows whose ``doc_id`` is not in ``excluded``, preserving the schema."""
        excluded_ids = excluded.select("doc_id").hint("shuffle_hash").alias("dropped")
        join_condition = F.col("kept.doc_id") == F.col("dropped.doc_id")
        return self.rows.alias("kept").join(excluded_ids, join_condition, "left_anti")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def compute_num_partitions(total_size: float, partition_size: float) -> int:
    """Return how many partitions of at most ``partition_size`` are needed (minimum one)."""
    return max(1, math.ceil(total_size / partition_size))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and read it back.

    The data survives executor loss. Upstream shuffle files are cleaned up immediately, so a
    multi-step job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, new_scratch_dir(spark, label))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _is_file_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project" and plan.outputSet().subsetOf(
        plan.child().outputSet()
    ):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())
