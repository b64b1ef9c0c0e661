"""Train the classifier: sweep label thresholds, then evaluate and register the best model."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tonegauge.errors import NoEligibleRunError
from tonegauge.functions.ratings import LABEL_THRESHOLD
from tonegauge.operators import evaluation
from tonegauge.operators.bayes import block_statistics, fit_naive_bayes
from tonegauge.operators.estimators import ToxicityClassifierModel
from tonegauge.operators.layers import clean_training_data
from tonegauge.operators.profiling import dataset_fingerprint, dataset_shape
from tonegauge.operators.splits import TEST, VALIDATION
from tonegauge.operators.term_blocks import pack_texts
from tonegauge.plans import trials
from tonegauge.session import materialize
from tonegauge.sources.lakehouse import GOLD, Lakehouse
from tonegauge.sources.registry import Lineage, ModelRegistry
from tonegauge.sources.run_log import RunLog

REGISTRATION_RUN = "best_model_registration"


class ThresholdSweep:
    """A sweep with one run per label threshold, each with its own labels, split, vocabulary and model.

    The threshold determines which comments are labeled toxic; it is not the decision cutoff. The
    runs share every pass over the data. ``runs`` holds their validation metrics, and ``winner`` is
    the row with the highest recall, or ``None``. Test splits are scored only if ``with_test`` is
    set. The corpus is read once, and ``texts`` holds its materialized texts.
    """

    def __init__(
        self, corpus: DataFrame, thresholds: Sequence[float], with_test: bool = False
    ):
        self.thresholds = [float(threshold) for threshold in thresholds]
        self.run_names = [f"threshold_{threshold}" for threshold in self.thresholds]
        indices = range(len(thresholds))
        texts = trials.split_texts(corpus, self.thresholds)
        self.texts = texts.select("comment_text")
        train_labels = {f"train_label_{i}": trials.train_label(i) for i in indices}
        label_split_cols = [
            column_fn(i)
            for i in indices
            for column_fn in (trials.label_of, trials.split_of)
        ]
        examples = texts.withColumns(train_labels).select(
            "comment_text", *label_split_cols, *train_labels
        )
        documents = pack_texts(examples, "comment_text")
        statistics = block_statistics(documents, list(train_labels))
        splits = (VALIDATION, TEST) if with_test else (VALIDATION,)
        self.trials = [
            trials.Trial(
                statistics[i],
                trials.label_of(i),
                trials.split_if_in(*splits, labelling=i),
            )
            for i in indices
        ]
        self._cutoffs = materialize(trials.trial_cutoffs(documents, self.trials))
        validation = self._cutoffs.filter(F.col("split_name") == VALIDATION)
        metrics = trials.trial_metrics(validation, self.trials)
        self.runs = materialize(trials.mark_best(metrics)).withColumn(
            "label_threshold", trials.trial_setting(self.thresholds)
        )
        self._rows = self.runs.collect()
        self.winner = next((row for row in self._rows if row.is_best), None)

    def validation_cutoffs(self) -> DataFrame:
        """Return the validation cutoff table for every run that has a model."""
        fitted_indices = [
            i
            for i, trial in enumerate(self.trials)
            if trial.statistics.has_both_classes
        ]
        has_model = F.col("trial").isin(fitted_indices)
        return self._cutoffs.filter(has_model & (F.col("split_name") == VALIDATION))

    def holdout_cutoffs(self) -> DataFrame:
        """Return the cutoff table for the best run's test split, without refitting the model."""
        is_best_trial = F.col("trial") == self.winner.trial
        return self._cutoffs.filter(is_best_trial & (F.col("split_name") == TEST))

    def log_runs(self, run_log: RunLog) -> None:
        """Append each run's threshold and validation metrics to the run log."""
        run_log.log_runs(
            {
                self.run_names[row.trial]: {
                    "threshold": row.label_threshold,
                    **_prefix_metrics("val", row),
                }
                for row in self._rows
            }
        )


def load_training_data(lake: Lakehouse) -> DataFrame:
    """Load the distinct text and toxicity pairs with no missing values from the current gold table."""
    return clean_training_data(lake.table_scan(GOLD))


def train_and_register(
    lake: Lakehouse,
    registry: ModelRegistry,
    run_log: RunLog,
    thresholds: Sequence[float] = (LABEL_THRESHOLD,),
    save_unit: bool = False,
) -> int:
    """Train on gold, log metrics and curves, and return the best model's new, unpromoted version.

    The version records its run id and corpus hash. If ``save_unit`` is set, the model is also saved
    as a run artifact: a ``PipelineModel`` that scores raw text. Raises ``NoEligibleRunError``,
    after logging the runs, if none has a validation recall above 0.
    """
    gold = lake.table_scan(GOLD)
    run_log.log_table("gold_shape", dataset_shape(gold))
    sweep = ThresholdSweep(clean_training_data(gold), thresholds, with_test=True)
    sweep.log_runs(run_log)
    run_name = trials.trial_setting(sweep.run_names)
    validation = sweep.validation_cutoffs().withColumn("run_name", run_name)
    if sweep.winner is None:
        _log_curves(run_log, validation)
        raise NoEligibleRunError(
            f"no threshold of {sweep.thresholds} has a validation recall above 0"
        )

    holdout = sweep.holdout_cutoffs().withColumn("run_name", F.lit(REGISTRATION_RUN))
    _log_curves(run_log, validation.unionByName(holdout))
    fingerprint = dataset_fingerprint(sweep.texts).first()
    entries = {
        "best_threshold": sweep.winner.label_threshold,
        "dataset_row_count": fingerprint.n_rows,
        "dataset_hash": fingerprint.dataset_hash,
        **_prefix_metrics("test", evaluation.summarize(holdout).first()),
    }
    run_log.log_runs({REGISTRATION_RUN: entries})
    model = fit_naive_bayes(sweep.trials[sweep.winner.trial].statistics)
    artifact_path = run_log.artifact_folder("model") if save_unit else None
    if artifact_path:
        PipelineModel([ToxicityClassifierModel(model)]).save(artifact_path)
    lineage = Lineage(
        run_log.run_id(REGISTRATION_RUN), fingerprint.dataset_hash, artifact_path
    )
    return registry.model_write(model, sweep.winner.label_threshold, lineage=lineage)


def version_lineage(registry: ModelRegistry, run_log: RunLog) -> DataFrame:
    """Return the run, dataset details and recall of each version registered by a logged session."""
    run_id = F.concat_ws("/", "session_id", "run_name").alias("run_id")
    runs = (
        run_log.history()
        .groupBy("session_id", run_id)
        .pivot("entry", ["threshold", "val_recall", "test_recall", "dataset_row_count"])
        .max("entry_value")
    )
    row_count = F.col("dataset_row_count").cast("bigint")
    registrations = runs.select("run_id", "session_id", row_count, "test_recall")
    candidates = runs.selectExpr(
        "session_id", "threshold AS label_threshold", "val_recall"
    )
    shapes = run_log.history("gold_shape").selectExpr(
        "session_id", "n_rows AS gold_rows", "n_cols AS gold_columns"
    )
    return (
        registry.versions()
        .select("model_version", "label_threshold", *Lineage._fields)
        .join(registrations, "run_id")
        .join(candidates, ["session_id", "label_threshold"])
        .join(shapes, "session_id")
    )


def _prefix_metrics(prefix: str, metrics: Row) -> dict[str, float | None]:
    return {f"{prefix}_{name}": metrics[name] for name in evaluation.METRICS}


def _log_curves(run_log: RunLog, cutoffs: DataFrame) -> None:
    group_keys = ["run_name", "split_name"]
    run_log.log_table(
        "confusion_matrix", evaluation.confusion_cells(cutoffs, group_keys)
    )
    run_log.log_table("roc_curve", evaluation.roc_curve(cutoffs, group_keys))
    run_log.log_table("pr_curve", evaluation.pr_curve(cutoffs, group_keys))
