"""Holdout split and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.llm.corpus import store, text_or_empty
from tonegauge.operators.frames import union_all


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the holdout set, a deterministic third of all documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows in the training split."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Materialise a stratified sample with ``doc_id``, ``label``, ``text`` and ``draw`` columns.

    Selects up to ``per_class`` documents per class with the lowest ``draw``, a hash of the id.
    Labels other than 0 and 1, conflicting labels and labels with no matching document are ignored.
    """
    doc_labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("label").alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    matched_labels = store(
        matched_labels.withColumn("draw", F.xxhash64("doc_id")), "labels"
    )
    sampled_labels = union_all(
        matched_labels.filter(F.col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.withColumn("label", F.col("label").cast("int")).distinct()
    return store(sample, "labelled-sample")
