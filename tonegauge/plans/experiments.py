"""Experiments with classifier variants and challenger models on a rated corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.metrics import rounded_probability
from tonegauge.functions.ratings import binarize_label
from tonegauge.functions.text import GOLD_FEATURES, comment_id, gold_feature_columns
from tonegauge.operators.bayes import class_statistics, fit_classifier, self_train
from tonegauge.operators.frames import literal_frame, top_per_group
from tonegauge.operators.joins import broadcast_if_small
from tonegauge.operators.logistic import fit_feature_model, fit_text_model
from tonegauge.operators.models import LogisticTextModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    fold_no,
    stratified_split,
    stratum,
    train_position,
)
from tonegauge.operators.tfidf import BAG, tokenize_documents
from tonegauge.plans.trials import (
    Trial,
    filter_by_split,
    label_of,
    mark_best,
    prepare_documents,
    prepare_stratified_documents,
    score_trials,
    split_if_in,
    train_label,
    trial_cutoffs,
    trial_metrics,
    trial_setting,
    with_comment_id,
)
from tonegauge.schemas import SUBTYPES
from tonegauge.session import materialize

SMOOTHING_GRID = (1.0, 0.3, 0.1, 0.03, 0.01)
TRAIN_SHARES = (0.125, 0.25, 0.5, 1.0)


def cross_validate(corpus_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return metrics for each non-empty stratified fold, fitting only on the other folds."""
    documents_df = prepare_stratified_documents(corpus_df)
    fold = fold_no(stratum(), n_folds)
    statistics = class_statistics(
        documents_df, [F.when(fold != i, label_of()) for i in range(n_folds)]
    )
    trials = [
        Trial(statistics[i], label_of(), F.when(fold == i, VALIDATION))
        for i in range(n_folds)
    ]
    metrics_df = trial_metrics(trial_cutoffs(documents_df, trials), trials)
    return metrics_df.filter(F.col("n_held_out") > 0).withColumnRenamed("trial", "fold")


def search_smoothing(
    corpus_df: DataFrame, alphas: Sequence[float] = SMOOTHING_GRID
) -> DataFrame:
    """Return validation metrics per smoothing strength, computing class statistics only once."""
    documents_df = prepare_documents(corpus_df)
    (statistics,) = class_statistics(documents_df, [train_label()])
    trials = [
        Trial(statistics, label_of(), split_if_in(VALIDATION), alpha)
        for alpha in alphas
    ]
    metrics_df = mark_best(trial_metrics(trial_cutoffs(documents_df, trials), trials))
    return metrics_df.withColumn(
        "alpha", trial_setting([float(alpha) for alpha in alphas])
    )


def compute_learning_curve(
    corpus_df: DataFrame, train_shares: Sequence[float] = TRAIN_SHARES
) -> DataFrame:
    """Return validation metrics for nested, stratified training subsets of increasing size."""
    documents_df = prepare_stratified_documents(corpus_df)
    labels = [
        F.when(train_position(stratum()) <= share, train_label())
        for share in train_shares
    ]
    statistics = class_statistics(documents_df, labels)
    trials = [Trial(stats, label_of(), split_if_in(VALIDATION)) for stats in statistics]
    metrics_df = trial_metrics(trial_cutoffs(documents_df, trials), trials)
    return metrics_df.withColumn(
        "train_share", trial_setting([float(share) for share in train_shares])
    )


def top_misclassifications(corpus_df: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` most confident validation errors of each type, with their texts."""
    documents_df = prepare_documents(corpus_df)
    model = fit_classifier(documents_df, train_label())
    scored_df = Scorer.of(model).score(filter_by_split(documents_df, VALIDATION))
    is_positive = F.col("label") == 1
    error_type = F.when(is_positive, "miss").otherwise("false_alarm")
    errors_df = scored_df.filter(F.col("label") != F.col("prediction")).withColumn(
        "mistake", error_type
    )
    confidence_order = F.when(is_positive, rounded_probability()).otherwise(
        -rounded_probability()
    )
    top_errors_df = top_per_group(
        errors_df, ["mistake"], [confidence_order, "comment_id"], k, "mistake_rank"
    )
    return with_comment_id(corpus_df).join(
        broadcast_if_small(top_errors_df), "comment_id"
    )


def classify_subtypes(corpus_df: DataFrame) -> DataFrame:
    """Fit one classifier per abuse subtype on the same split and score the test comments."""
    documents_df = prepare_documents(corpus_df)
    labels = [binarize_label(subtype) for subtype in SUBTYPES]
    in_train = train_label().isNotNull()
    statistics = class_statistics(
        documents_df, [F.when(in_train, label) for label in labels]
    )
    trials = [
        Trial(stats, label, split_if_in(TEST))
        for stats, label in zip(statistics, labels)
    ]
    scored_df = score_trials(documents_df, trials, key="comment_id")
    return scored_df.withColumn("subtype", trial_setting(SUBTYPES))


def adapt_to_events(corpus_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Self-train on unlabelled live messages and score the held-out comments."""
    documents_df = prepare_documents(corpus_df)
    (statistics,) = class_statistics(documents_df, [train_label()])
    messages_df = events_df.select("message").dropna().distinct()
    unlabelled_df = messages_df.withColumn("comment_id", comment_id("message")).join(
        documents_df.select("comment_id"), "comment_id", "left_anti"
    )
    model = self_train(statistics, tokenize_documents(unlabelled_df, "message"))
    return Scorer.of(model).score(filter_by_split(documents_df, VALIDATION, TEST))


def fit_and_score_feature_model(corpus_df: DataFrame, model_path: str) -> DataFrame:
    """Fit a model on only the four gold features and score the held-out comments.

    Count features are transformed with ``ln(1 + x)``. Coefficients are saved to ``model_path``.
    """
    features_df = with_comment_id(corpus_df).select(
        "comment_id", "toxicity", *gold_feature_columns("comment_text")
    )
    count_cols = [name for name in GOLD_FEATURES if name != "uppercase_ratio"]
    transformed_df = materialize(
        features_df.withColumns({name: F.log1p(name) for name in count_cols})
    )
    split_df = materialize(stratified_split(transformed_df, binarize_label()))
    in_train = F.col("split_name") == TRAIN
    model = fit_feature_model(split_df.filter(in_train), list(GOLD_FEATURES))
    coefficients = [("intercept", model.intercept), *model.coefficients.items()]
    coefficients_df = literal_frame(
        corpus_df.sparkSession, coefficients, "feature string, coefficient double"
    )
    coefficients_df.write.parquet(model_path)
    return split_df.filter(~in_train).withColumn("probability", model.probability())


def fit_and_score_text_model(corpus_df: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the logistic challenger model, then reload it and score the test comments."""
    documents_df = prepare_documents(corpus_df)
    train_df = documents_df.select("row_no", train_label().alias("label"), BAG).dropna(
        subset="label"
    )
    fit_text_model(train_df).save(model_path)
    model = LogisticTextModel.load(corpus_df.sparkSession, model_path)
    return Scorer.of(model).score(filter_by_split(documents_df, TEST))
