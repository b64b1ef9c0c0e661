"""Queries for individual classifier training steps and the end-to-end pipeline."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.errors import NoEligibleRunError
from tonegauge.functions.cleaning import clean_text
from tonegauge.functions.ratings import (
    CANDIDATE_THRESHOLDS,
    LABEL_THRESHOLD,
    binarize_label,
)
from tonegauge.operators import splits, tfidf
from tonegauge.operators.bayes import fit_classifier
from tonegauge.operators.frames import literal_frame
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.layers import distinct_texts, clean_training_data
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.splits import TEST, TRAIN, VALIDATION
from tonegauge.plans import refinery
from tonegauge.plans.training import ThresholdSweep, train_and_register, version_lineage
from tonegauge.plans.trials import (
    filter_by_split,
    prepare_documents,
    split_of,
    train_label,
    with_comment_id,
)
from tonegauge.queries.common import (
    bronze,
    corpus,
    create_delivery_dir,
    create_empty_lakehouse,
    create_empty_registry,
    returns,
)
from tonegauge.session import materialize, new_scratch_dir
from tonegauge.sources.csv_files import scan_csv
from tonegauge.sources.lakehouse import GOLD, Lakehouse
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.run_log import RunLog

METRIC_FIELDS = (
    "recall double, precision double, f1 double, roc_auc double, avg_precision double"
)

log = logging.getLogger(__name__)


@returns("comment_text string, toxicity double, label int")
def training_set_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate (text, toxicity) pairs and add a binary label."""
    return clean_training_data(bronze(spark, data_dir)).withColumn(
        "label", binarize_label()
    )


@returns("comment_id string, clean_text string")
def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the classifier's text normalization to every distinct text."""
    texts = distinct_texts(bronze(spark, data_dir))
    return texts.withColumn("clean_text", clean_text("comment_text"))


@returns("comment_id string, label int, split_name string")
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class of the corpus reproducibly into 64% train, 16% validation, 20% test."""
    examples_df = with_comment_id(corpus(spark, data_dir)).drop("comment_text")
    return splits.stratified_split(examples_df, binarize_label())


@returns("comment_id string, term string, tf bigint")
def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies for every text in the corpus."""
    texts = with_comment_id(corpus(spark, data_dir))
    return tfidf.term_counts(
        tfidf.tokenize_documents(texts, "comment_text", "comment_id")
    )


@returns("term string, doc_freq bigint, idf double")
def idf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and inverse document frequencies on the train split."""
    return tfidf.idf_fit(
        filter_by_split(prepare_documents(corpus(spark, data_dir)), TRAIN)
    )


@returns("comment_id string, term string, split_name string, weight double")
def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for every text using the training vocabulary."""
    documents = prepare_documents(corpus(spark, data_dir))
    vocabulary = materialize(tfidf.idf_fit(filter_by_split(documents, TRAIN)))
    documents_with_split = documents.withColumn("split_name", split_of())
    return tfidf.tfidf(documents_with_split, TermIndex(vocabulary), "row_no")


@returns(
    "term string, idf double, log_theta_0 double, log_theta_1 double, log_prior_0 double, "
    "log_prior_1 double"
)
def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Naive Bayes on the train split, register it and return the reloaded weights."""
    fitted_model = fit_classifier(
        prepare_documents(corpus(spark, data_dir)), train_label()
    )
    registry = create_empty_registry(spark)
    model = registry.load(registry.model_write(fitted_model, LABEL_THRESHOLD))
    priors = {
        "log_prior_0": F.lit(model.log_prior_0),
        "log_prior_1": F.lit(model.log_prior_1),
    }
    return model.terms.withColumns(priors)


@returns(
    "comment_id string, split_name string, label int, probability double, prediction int"
)
def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and score the validation and test splits."""
    documents = prepare_documents(corpus(spark, data_dir))
    scorer = Scorer.of(fit_classifier(documents, train_label()))
    return scorer.score(filter_by_split(documents, VALIDATION, TEST))


@returns(
    f"label_threshold double, n_train bigint, n_validation bigint, {METRIC_FIELDS}, is_best boolean"
)
def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel, resplit and refit per threshold, log the runs and mark the best by recall."""
    sweep = ThresholdSweep(corpus(spark, data_dir), CANDIDATE_THRESHOLDS)
    sweep.log_runs(RunLog(spark, new_scratch_dir(spark, "runs")))
    return sweep.runs.withColumnRenamed("n_held_out", "n_validation")


@returns("run_name string, entry string, entry_value double")
def train_and_register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, train on it, register the best model and return the numeric run log entries."""
    run_log = RunLog(spark, new_scratch_dir(spark, "runs"))
    _run_training(
        bronze(spark, data_dir),
        create_empty_lakehouse(spark),
        create_empty_registry(spark),
        run_log,
    )
    return run_log.entries().filter(F.col("entry_text").isNull())


@returns(
    "model_version bigint, session_no int, run_id string, gold_rows bigint, gold_columns int, "
    "dataset_row_count bigint, dataset_hash string, val_recall double, test_recall double, "
    "mean_probability double"
)
def model_version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without and then with the CSV deliveries, and return each model version's lineage.

    Each version's saved pipeline artifact is reloaded to score the gold texts.
    """
    lakehouse = create_empty_lakehouse(spark)
    registry = create_empty_registry(spark)
    runs_dir = new_scratch_dir(spark, "runs")
    bronze_df = bronze(spark, data_dir)
    deliveries_df = scan_csv(spark, create_delivery_dir(spark, data_dir))
    session_ids = []
    for training_df in (bronze_df, bronze_df.unionByName(deliveries_df)):
        run_log = RunLog(spark, runs_dir)
        _run_training(training_df, lakehouse, registry, run_log, save_unit=True)
        session_ids.append(run_log.session_id)

    lineage = materialize(version_lineage(registry, RunLog(spark, runs_dir)))
    texts = lakehouse.table_scan(GOLD).select("comment_text").dropna()
    version_scores = []
    for version in lineage.collect():
        scored_df = PipelineModel.load(version.artifact).transform(texts)
        (mean,) = scored_df.agg(F.avg("probability")).first()
        version_scores.append(
            (version.model_version, session_ids.index(version.session_id) + 1, mean)
        )
    schema = "model_version bigint, session_no int, mean_probability double"
    return lineage.join(literal_frame(spark, version_scores, schema), "model_version")


def _run_training(
    bronze_df: DataFrame,
    lakehouse: Lakehouse,
    registry: ModelRegistry,
    run_log: RunLog,
    save_unit: bool = False,
) -> None:
    refinery.build_silver(lakehouse, bronze_df)
    refinery.build_gold(lakehouse)
    try:
        train_and_register(lakehouse, registry, run_log, save_unit=save_unit)
    except NoEligibleRunError as exc:
        log.warning("nothing was registered: %s", exc)
