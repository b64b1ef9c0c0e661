"""Queries for profiling the labeled data."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.functions.ratings import CANDIDATE_THRESHOLDS, binarize_label
from tonegauge.functions.text import gold_feature_columns, toxic_word_count
from tonegauge.operators import profiling
from tonegauge.operators.evaluation import classification_metrics
from tonegauge.queries.common import bronze, corpus, returns


@returns("layer string, n_rows bigint, n_dropped bigint, n_null_text bigint")
def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile retained and dropped row counts at each layer from bronze to the training set."""
    return profiling.layer_reconciliation(bronze(spark, data_dir))


@returns(
    "comment_id string, n_rows bigint, n_toxic bigint, min_toxicity double, max_toxicity double"
)
def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate texts with conflicting labels, where deduplication determines the label."""
    return profiling.label_conflicts(bronze(spark, data_dir))


@returns(
    "column_name string, n bigint, mean double, stddev double, minimum double, p25 double, "
    "p50 double, p75 double, maximum double"
)
def gold_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the label, toxicity score and each gold feature."""
    numeric_df = corpus(spark, data_dir).select(
        binarize_label().alias("label"),
        "toxicity",
        *gold_feature_columns("comment_text")
    )
    return profiling.describe(numeric_df, numeric_df.columns)


@returns("feature string, score_name string, n bigint, correlation double")
def feature_score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each gold feature with each of the seven annotator scores."""
    return profiling.feature_correlations(bronze(spark, data_dir))


@returns("label_threshold double, label int, n_comments bigint, share double")
def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution for each candidate label threshold."""
    return profiling.label_counts(corpus(spark, data_dir), CANDIDATE_THRESHOLDS)


@returns("n_rows bigint, dataset_hash string")
def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short version hash of the training texts, independent of row order."""
    return profiling.dataset_fingerprint(corpus(spark, data_dir))


@returns(
    "tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double, f1 double"
)
def keyword_flag_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the online single-keyword flag against the annotator labels."""
    predictions_df = corpus(spark, data_dir).select(
        binarize_label().alias("label"),
        toxic_word_count("comment_text").alias("prediction"),
    )
    return classification_metrics(predictions_df)


@returns(
    "term string, term_rank int, n_toxic bigint, n_other bigint, chi_square double"
)
def top_toxic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 toxic terms by chi-square score as candidates for the keyword flag."""
    return profiling.toxic_terms(corpus(spark, data_dir))
