"""Classifier evaluation on *scored* rows with ``label``, ``probability`` and ``prediction``.

Metrics are grouped by the ``by`` columns, such as run and split. Curves and their areas are
exact: rows are first aggregated by score, then the distinct scores are ranked in range slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.metrics import (
    f1,
    confusion_matrix_counts,
    precision,
    safe_divide,
    recall,
)
from tonegauge.operators.frames import top_per_group
from tonegauge.operators.ordering import range_slices, with_running_aggregates
from tonegauge.operators.splits import TEST, VALIDATION

METRICS = ("recall", "precision", "f1", "roc_auc", "avg_precision")

_OUTCOMES = ("tp", "fp", "fn", "tn")


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts and the precision, recall and F1 of the toxic class."""
    return (
        scored.groupBy(*by)
        .agg(*confusion_matrix_counts())
        .select("*", precision(), recall(), f1())
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all four (``actual``, ``predicted``) pairs per group, including zero counts."""
    return confusion_cells(scored.groupBy(*by).agg(*confusion_matrix_counts()), by)


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a confusion matrix from pre-aggregated counts, such as a ``cutoff_table``."""
    cells = F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return counts.groupBy(*by).agg(*_outcome_sums()).select(*by, cells)


def cutoff_table(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of counts per distinct probability, for computing curves and their areas.

    ``positives`` and ``negatives`` count the examples at the ``cutoff``, ``hits`` and
    ``false_alarms`` count those at or above it, and ``n_positive`` and ``n_negative`` are group
    totals. ``below`` holds the probability, positives and negatives of the next lower cutoff.
    The confusion matrix counts cover only the examples at the cutoff.
    """
    score_counts = scored.groupBy(*by, "probability").agg(*confusion_matrix_counts())
    score_counts = score_counts.withColumns(
        {"positives": F.col("tp") + F.col("fn"), "negatives": F.col("fp") + F.col("tn")}
    )
    ranked = with_running_aggregates(
        score_counts,
        by=by,
        order=["probability"],
        slices=range_slices(scored, F.col("probability")),
        sums={"missed": F.col("positives"), "cleared": F.col("negatives")},
        maxima={"below": F.struct("probability", "positives", "negatives")},
        exclusive=True,
    )
    return ranked.select(
        *by,
        F.col("probability").alias("cutoff"),
        *_OUTCOMES,
        "positives",
        "negatives",
        "below",
        (F.col("missed_total") - F.col("missed")).alias("hits"),
        (F.col("cleared_total") - F.col("cleared")).alias("false_alarms"),
        F.col("missed_total").alias("n_positive"),
        F.col("cleared_total").alias("n_negative"),
    )


def roc_curve(cutoffs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a ``cutoff_table``'s ROC points and origin, dropping points between equal steps."""
    is_redundant = F.col("below.positives").eqNullSafe(F.col("positives")) & (
        F.col("below.negatives").eqNullSafe(F.col("negatives"))
    )
    return _with_origin(
        cutoffs.filter(_is_highest_cutoff() | ~is_redundant), by
    ).select(
        *by,
        F.col("hits").alias("tp"),
        F.col("false_alarms").alias("fp"),
        "cutoff",
        F.try_divide("hits", "n_positive").alias("tpr"),
        F.try_divide("false_alarms", "n_negative").alias("fpr"),
    )


def pr_curve(cutoffs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return all precision-recall points of a ``cutoff_table``, plus the endpoint (1, 0)."""
    n_flagged = F.col("hits") + F.col("false_alarms")
    return _with_origin(cutoffs, by).select(
        *by,
        n_flagged.alias("n_flagged"),
        "cutoff",
        F.when(n_flagged == 0, 1.0)
        .otherwise(F.try_divide("hits", n_flagged))
        .alias("precision"),
        F.when(n_flagged == 0, 0.0)
        .otherwise(F.try_divide("hits", "n_positive"))
        .alias("recall"),
    )


def roc_auc() -> Column:
    """Aggregate a ``cutoff_table`` into ROC AUC, or null if either class is absent."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("hits") - F.col("positives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(concordant_pairs, total_pairs).alias("roc_auc")


def average_precision() -> Column:
    """Aggregate a ``cutoff_table`` into the step-wise area under the precision-recall curve."""
    weighted_precision = F.col("positives") * (
        F.col("hits") / (F.col("hits") + F.col("false_alarms"))
    )
    return safe_divide(F.sum(weighted_precision), F.sum("positives")).alias(
        "avg_precision"
    )


def summarize(cutoffs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and all ``METRICS`` per group from a ``cutoff_table``."""
    aggregated = cutoffs.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        *_outcome_sums(),
        roc_auc(),
        average_precision(),
    )
    return aggregated.select(
        *by,
        "n_positive",
        "n_negative",
        recall(),
        precision(),
        f1(),
        "roc_auc",
        "avg_precision",
    )


def evaluate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class sizes and all ``METRICS`` per group from scored rows."""
    return summarize(cutoff_table(scored, by), by)


def select_best_run(
    runs: DataFrame, ties: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Select the run with the highest nonzero ``recall`` per group, then by ascending ``ties``."""
    candidates = runs.filter(F.col("recall") > 0)
    return top_per_group(candidates, by, [F.desc("recall"), *ties], 1, "_place").drop(
        "_place"
    )


def tune_cutoff(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the cutoff that maximizes validation F1 and report its test metrics.

    Both splits are ranked together to avoid joining the selected cutoff back to the test rows.
    """
    conditions = {
        f"{split}_{label}": (F.col("split_name") == split) & (F.col("label") == label)
        for split in (VALIDATION, TEST)
        for label in (0, 1)
    }
    score_counts = scored.groupBy(*by, "probability").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    is_candidate = F.col(f"{VALIDATION}_0") + F.col(f"{VALIDATION}_1") > 0
    ranked = with_running_aggregates(
        score_counts.withColumn("is_candidate", is_candidate),
        by=by,
        order=[F.desc("probability")],
        slices=range_slices(scored, -F.col("probability")),
        sums={name: F.col(name) for name in conditions},
    )

    def get_confusion_counts(split: str) -> dict[str, Column]:
        tp = F.col(f"{split}_1")
        return {
            "tp": tp,
            "fp": F.col(f"{split}_0"),
            "fn": F.col(f"{split}_1_total") - tp,
        }

    candidates = (
        ranked.filter(F.col("is_candidate") & (F.col(f"{VALIDATION}_1_total") > 0))
        .withColumns(get_confusion_counts(VALIDATION))
        .withColumn("val_f1", f1())
    )
    best = top_per_group(
        candidates, by, [F.desc("val_f1"), F.desc("probability")], 1, "_place"
    )
    return best.withColumns(get_confusion_counts(TEST)).select(
        *by,
        F.col("probability").alias("cutoff"),
        "val_f1",
        precision().alias("test_precision"),
        recall().alias("test_recall"),
        f1().alias("test_f1"),
    )


def _outcome_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _OUTCOMES]


def _is_highest_cutoff() -> Column:
    return (F.col("hits") == F.col("positives")) & (
        F.col("false_alarms") == F.col("negatives")
    )


def _with_origin(cutoffs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit an origin point (no predicted positives) alongside each group's highest cutoff."""
    point = F.struct("cutoff", "hits", "false_alarms")
    origin = F.expr(
        "named_struct('cutoff', double(NULL), 'hits', 0L, 'false_alarms', 0L)"
    )
    points = F.when(_is_highest_cutoff(), F.array(origin, point)).otherwise(
        F.array(point)
    )
    return cutoffs.select(*by, "n_positive", "n_negative", F.inline(points))
