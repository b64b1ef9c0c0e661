"""Queries for monitoring model quality, drift and live traffic."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators import drift, model_audits
from tonegauge.operators.layers import rated_corpus
from tonegauge.queries.common import (
    bronze,
    corpus,
    events,
    live_comments,
    load_production_model,
    returns,
)
from tonegauge.schemas import SUBTYPES
from tonegauge.sources.registry import PRODUCTION, STAGING, ModelRegistry


@returns(
    "model_version bigint, tp bigint, fp bigint, fn bigint, tn bigint, precision double, "
    "recall double, f1 double"
)
def registered_models_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all registered model versions on the current corpus before promoting one."""
    models = ModelRegistry.at(spark, data_dir).all_models()
    return model_audits.backtest(corpus(spark, data_dir), models)


@returns(
    "subtype string, n_comments bigint, n_flagged bigint, recall double, mean_probability double"
)
def recall_by_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's recall for each toxicity subtype."""
    rated_df = rated_corpus(bronze(spark, data_dir), SUBTYPES)
    return model_audits.subtype_recall(rated_df, load_production_model(spark, data_dir))


@returns(
    "arrival_date date, n_events bigint, n_both bigint, n_production_only bigint, "
    "n_staging_only bigint, mean_abs_diff double"
)
def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare production and staging model predictions on each day's live comments."""
    production, staging = map(
        ModelRegistry.at(spark, data_dir).model_read, (PRODUCTION, STAGING)
    )
    return model_audits.shadow_comparison(
        live_comments(spark, data_dir), production, staging
    )


@returns(
    "arrival_date date, n_events bigint, n_rated bigint, tp bigint, fp bigint, fn bigint, "
    "precision double, recall double"
)
def live_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision and recall on live comments whose text is in the labeled corpus."""
    model = load_production_model(spark, data_dir)
    comments_df = events(spark, data_dir).dropna(subset="message")
    return model_audits.live_quality(comments_df, corpus(spark, data_dir), model)


@returns(
    "arrival_date date, n_events bigint, n_tokens bigint, n_unknown bigint, unknown_share double, "
    "n_prior_only bigint"
)
def vocabulary_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's daily out-of-vocabulary rate."""
    model = load_production_model(spark, data_dir)
    return drift.vocabulary_coverage(live_comments(spark, data_dir), model)


@returns("term string, approx_count bigint, n_unknown bigint")
def approx_frequent_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of frequent terms missing from the production model's vocabulary.

    Useful for detecting new slang and obfuscated insults.
    """
    model = load_production_model(spark, data_dir)
    return drift.frequent_unknown_terms(live_comments(spark, data_dir), model)


@returns(
    "arrival_date date, feature string, n_events bigint, baseline_mean double, day_mean double, "
    "ks_distance double"
)
def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily text feature drift (Kolmogorov-Smirnov distance) from the training data."""
    comments_df = events(spark, data_dir).dropna(subset="message")
    return drift.feature_drift(comments_df, corpus(spark, data_dir))


@returns(
    "arrival_date date, n_events bigint, flagged_share double, baseline_flagged_share double, "
    "stability_index double"
)
def score_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily score drift (PSI) from the training data, without requiring labels."""
    model = load_production_model(spark, data_dir)
    return drift.score_drift(
        live_comments(spark, data_dir), corpus(spark, data_dir), model
    )


@returns(
    "arrival_date date, n_events bigint, approx_users bigint, approx_messages bigint, "
    "approx_store_keys bigint"
)
def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users and messages, and the cumulative online store key count."""
    return drift.daily_distinct_counts(events(spark, data_dir))
