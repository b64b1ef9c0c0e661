"""Predictions and evaluation metrics for the toxic class. Undefined metrics default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_CUTOFF = 0.5


def predict_proba(log_odds: Column) -> Column:
    """Convert log-odds to the probability of the toxic class."""
    return 1 / (1 + F.exp(-log_odds))


def is_flagged(probability: Column | str = "probability") -> Column:
    """Return true if the probability exceeds ``DECISION_CUTOFF``; ties are non-toxic."""
    return (
        F.col(probability) if isinstance(probability, str) else probability
    ) > DECISION_CUTOFF


def predict_label(probability: Column | str = "probability") -> Column:
    """Return the predicted class as 0 or 1."""
    return is_flagged(probability).cast("int")


def rounded_probability() -> Column:
    """Round ``probability`` to nine decimals so floating-point summation order cannot break ties."""
    return F.round("probability", 9)


def confusion_matrix_counts(weight: Column | int = 1) -> list[Column]:
    """Aggregate ``tp``, ``fp``, ``fn`` and ``tn`` counts from ``label`` and ``prediction``."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    label = F.col("label")
    prediction = F.col("prediction")
    return [
        total(F.when((label == actual) & (prediction == predicted), weight)).alias(name)
        for name, (actual, predicted) in cells.items()
    ]


def precision() -> Column:
    """Compute the fraction of flagged comments that are toxic from ``confusion_matrix_counts``."""
    return safe_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision")


def recall() -> Column:
    """Compute the fraction of toxic comments that are flagged."""
    return safe_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall")


def f1() -> Column:
    """Compute the harmonic mean of precision and recall."""
    return safe_divide(
        2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")
    ).alias("f1")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
