"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh the sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark, and returns the retained documents with their columns unchanged. The final
stage emits each document once per epoch. Null text is treated as empty, and empty input produces
empty output. Exact deduplication also drops rows with a null ID and keeps only one row per ID.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tonegauge.llm.corpus import store
from tonegauge.llm.decontamination import drop_contaminated
from tonegauge.llm.exact_dedup import drop_exact_duplicates
from tonegauge.llm.jaccard_join import drop_near_duplicates
from tonegauge.llm.labelled import training_labels
from tonegauge.llm.quality import drop_low_quality
from tonegauge.llm.queries import QUALITY_CUTOFF, read, standard_mixture
from tonegauge.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = training_labels(read(spark, sf_dir, "labels"), "quality")
    return drop_low_quality(docs, labels, QUALITY_CUTOFF)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return standard_mixture(docs).documents()


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the training mix to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
