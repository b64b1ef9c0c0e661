"""Queries for tuning the classifier and evaluating alternative models."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators.layers import rated_corpus
from tonegauge.plans import experiments
from tonegauge.queries.common import bronze, corpus, events, returns
from tonegauge.queries.training import METRIC_FIELDS
from tonegauge.schemas import SCORES
from tonegauge.session import new_scratch_dir

_HELD_OUT_SCHEMA = "comment_id string, split_name string, label int, probability double"


@returns(
    f"fold int, n_train bigint, n_held_out bigint, n_terms bigint, {METRIC_FIELDS}"
)
def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stratified five-fold cross-validation to assess the classifier's stability."""
    return experiments.cross_validate(corpus(spark, data_dir))


@returns(f"alpha double, {METRIC_FIELDS}, is_best boolean")
def smoothing_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the smoothing parameter and flag the best value by validation recall."""
    return experiments.search_smoothing(corpus(spark, data_dir))


@returns(f"train_share double, n_train bigint, n_terms bigint, {METRIC_FIELDS}")
def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by training set size to show whether more labeled data would help."""
    return experiments.compute_learning_curve(corpus(spark, data_dir))


@returns(
    "mistake string, mistake_rank int, comment_text string, toxicity double, probability double"
)
def worst_holdout_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most confident false positives and false negatives in the validation split."""
    return experiments.top_misclassifications(corpus(spark, data_dir))


@returns(
    "comment_id string, subtype string, label int, probability double, prediction int"
)
def subtype_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for each of the six toxicity subtypes and score the test split."""
    return experiments.classify_subtypes(rated_corpus(bronze(spark, data_dir), SCORES))


@returns(_HELD_OUT_SCHEMA)
def self_training_on_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train the classifier on unlabeled live comments and score the held-out texts."""
    return experiments.adapt_to_events(corpus(spark, data_dir), events(spark, data_dir))


@returns(_HELD_OUT_SCHEMA)
def feature_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the four gold features and score the held-out texts.

    The text classifier ignores these features, so this tests their standalone predictive power.
    """
    model_path = new_scratch_dir(spark, "feature-model")
    return experiments.fit_and_score_feature_model(corpus(spark, data_dir), model_path)


@returns("comment_id string, label int, probability double, prediction int")
def logistic_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the same TF-IDF vectors as Naive Bayes for comparison."""
    return experiments.fit_and_score_text_model(
        corpus(spark, data_dir), new_scratch_dir(spark, "text-model")
    )
