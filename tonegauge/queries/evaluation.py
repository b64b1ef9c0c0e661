"""Evaluate past training runs from their stored held-out scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.metrics import predict_label
from tonegauge.operators import calibration, estimates, evaluation
from tonegauge.operators.joins import broadcast_if_small
from tonegauge.operators.splits import TEST, VALIDATION
from tonegauge.queries.common import returns
from tonegauge.sources.tables import read_table

_RUN_KEYS = ["run_id"]
_GROUP_KEYS = ["run_id", "split_name"]
_GROUP_FIELDS = "run_id bigint, split_name string"


@returns(f"{_GROUP_FIELDS}, actual int, predicted int, n bigint")
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every run and split."""
    return evaluation.confusion_matrix(_load_scores(spark, data_dir), _GROUP_KEYS)


@returns(f"{_GROUP_FIELDS}, n bigint, precision double, recall double, f1 double")
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the toxic class for every run and split."""
    metrics = evaluation.classification_metrics(
        _load_scores(spark, data_dir), _GROUP_KEYS
    )
    return metrics.withColumn("n", F.expr("tp + fp + fn + tn"))


@returns(
    f"{_GROUP_FIELDS}, tp bigint, fp bigint, cutoff double, tpr double, fpr double"
)
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for every run and split."""
    return evaluation.roc_curve(
        evaluation.cutoff_table(_load_scores(spark, data_dir), _GROUP_KEYS), _GROUP_KEYS
    )


@returns(
    f"{_GROUP_FIELDS}, n_flagged bigint, cutoff double, precision double, recall double"
)
def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for every run and split."""
    return evaluation.pr_curve(
        evaluation.cutoff_table(_load_scores(spark, data_dir), _GROUP_KEYS), _GROUP_KEYS
    )


@returns(
    f"{_GROUP_FIELDS}, n_positive bigint, n_negative bigint, roc_auc double, avg_precision double"
)
def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for every run and split."""
    return evaluation.evaluate(_load_scores(spark, data_dir), _GROUP_KEYS)


@returns(
    "sweep_id bigint, run_id bigint, label_threshold double, val_recall double, "
    "test_recall double, test_precision double, test_f1 double, test_roc_auc double, "
    "test_avg_precision double"
)
def best_run_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sweep's best run by validation recall and report its test metrics."""
    val_metrics = evaluation.classification_metrics(
        _load_scores(spark, data_dir, VALIDATION), _RUN_KEYS
    )
    runs = read_table(spark, data_dir, "training_runs").join(val_metrics, _RUN_KEYS)
    selected_runs = evaluation.select_best_run(
        runs, ties=["sweep_pos", "run_id"], by=["sweep_id"]
    )
    best_runs = broadcast_if_small(
        selected_runs.select(
            "sweep_id", "run_id", "label_threshold", F.col("recall").alias("val_recall")
        )
    )
    test_metrics = evaluation.evaluate(
        _load_scores(spark, data_dir, TEST).join(best_runs, _RUN_KEYS, "semi"),
        _RUN_KEYS,
    )
    test_metrics = test_metrics.withColumnsRenamed(
        {name: f"test_{name}" for name in evaluation.METRICS}
    )
    return best_runs.join(test_metrics, _RUN_KEYS, "left")


@returns(
    "run_id bigint, cutoff double, val_f1 double, test_precision double, test_recall double, "
    "test_f1 double"
)
def decision_cutoff_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff that maximizes each run's validation F1 and evaluate it on the test split."""
    return evaluation.tune_cutoff(_load_scores(spark, data_dir), _RUN_KEYS)


@returns(
    f"{_GROUP_FIELDS}, bin_no int, n bigint, mean_probability double, toxic_share double, "
    "brier double"
)
def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed toxic rate per bin."""
    return calibration.calibration_bins(_load_scores(spark, data_dir), _GROUP_KEYS)


@returns("score_id bigint, run_id bigint, calibrated double")
def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic calibration on each run's validation scores and apply it to the test split."""
    validation, test = (
        _load_scores(spark, data_dir, split) for split in (VALIDATION, TEST)
    )
    return calibration.isotonic_calibrate(validation, test, _RUN_KEYS)


@returns(f"{_GROUP_FIELDS}, n_positive bigint, n_negative bigint, approx_auc double")
def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.003 in one pass, without ranking the scores."""
    return estimates.approx_roc_auc(_load_scores(spark, data_dir), _GROUP_KEYS)


@returns(
    "run_id bigint, n_positive bigint, recall double, recall_low double, recall_high double"
)
def bootstrap_recall_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each run's validation recall.

    The intervals help distinguish real differences between runs from sampling noise.
    """
    return estimates.recall_interval(
        _load_scores(spark, data_dir, VALIDATION), _RUN_KEYS
    )


def _load_scores(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    scores = read_table(spark, data_dir, "run_scores").filter(
        F.col("probability").isNotNull()
    )
    if split:
        scores = scores.filter(F.col("split_name") == split)
    return scores.withColumnRenamed("true_label", "label").withColumn(
        "prediction", predict_label()
    )
