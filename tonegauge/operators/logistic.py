"""Logistic regression on a small set of engineered features or on full TF-IDF vectors."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.errors import SingleClassError, TonegaugeError
from tonegauge.functions.metrics import predict_proba, total
from tonegauge.operators.frames import task_count
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.models import LogisticTextModel
from tonegauge.operators.tfidf import idf_fit, tfidf
from tonegauge.session import cached, materialize

MAX_NEWTON_STEPS = 100
# Convergence is quadratic, so the remaining error is roughly the square of the last step size.
STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FeatureModel:
    """Logistic regression model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        contributions = (F.col(name) * coef for name, coef in self.coefficients.items())
        return predict_proba(sum(contributions, F.lit(self.intercept)))


def fit_feature_model(
    train: DataFrame, feature_cols: list[str], penalty: float = 1.0
) -> FeatureModel:
    """Minimize the summed log loss of ``label`` plus an L2 term, ``penalty / 2 * ||coefs||^2``.

    Newton's method needs about six passes where L-BFGS needs dozens, and with few features each
    pass is a single small aggregation.
    """
    n_negative, n_positive = _class_sizes(train)
    initial_weights = np.array(
        [np.log(n_positive / n_negative)] + [0.0] * len(feature_cols)
    )
    ridge = penalty * np.eye(len(feature_cols))
    intercept, *coefs = _minimize(
        train, feature_cols, ridge, initial_weights, STEP_TOLERANCE
    )[0].tolist()
    return FeatureModel(intercept, dict(zip(feature_cols, coefs)))


def fit_text_model(
    train: DataFrame, penalty: float = 1.0, tolerance: float = 2e-3
) -> LogisticTextModel:
    """Fit the vocabulary, IDF and an L2-regularized logistic model on materialized documents.

    ``train`` must have ``row_no``, ``label`` and a bag of words. Each term has its own coefficient,
    and vocabulary-sized vectors stay in the terms DataFrame. Each iteration adds the scaled
    gradient to it as a new search direction, then uses Newton's method to find the best linear
    combination of all directions (sequential subspace optimization). Training stops when the
    relative loss improvement is at most ``tolerance``.
    """
    n_negative, n_positive = _class_sizes(train)
    terms = materialize(idf_fit(train).select("term", "idf"))
    tfidf_df = tfidf(train.drop("label"), TermIndex(terms), "row_no")
    tfidf_df = tfidf_df.withColumnRenamed("weight", "tf")
    samples = train.select("row_no", "label")
    weights = np.array([np.log(n_positive / n_negative)])
    loss = np.inf
    with cached(
        tfidf_df.repartition(task_count(train.sparkSession), "row_no")
    ) as doc_terms:
        for n in range(MAX_NEWTON_STEPS):
            terms = materialize(
                _with_direction(terms, doc_terms, samples, weights, penalty)
            )
            exprs = {f"along_{n}": F.col("tf") * F.col(f"direction_{n}")}
            projections = TermIndex(terms.select("term", "idf", f"direction_{n}")).sums(
                doc_terms, exprs
            )
            samples = materialize(
                samples.join(projections, "row_no", "left").fillna(0.0, list(exprs))
            )
            feature_cols, ridge = [
                f"along_{i}" for i in range(n + 1)
            ], penalty * _gram_matrix(terms, n + 1)
            prev_loss, (weights, loss) = loss, _minimize(
                samples, feature_cols, ridge, np.append(weights, 0), 0.05
            )
            if prev_loss - loss <= tolerance * loss:
                coefficient = _linear_combination("direction", weights).alias(
                    "coefficient"
                )
                return LogisticTextModel(
                    terms.select("term", "idf", coefficient), float(weights[0])
                )
    raise TonegaugeError(
        f"the logistic fit did not converge in {MAX_NEWTON_STEPS} passes"
    )


def _linear_combination(prefix: str, weights: np.ndarray) -> Column:
    """Return the weighted sum of ``{prefix}_{i}`` columns, skipping intercept ``weights[0]``."""
    indexed_weights = enumerate(weights[1:].tolist())
    return sum(
        (F.col(f"{prefix}_{i}") * weight for i, weight in indexed_weights), F.lit(0.0)
    )


def _with_direction(
    terms: DataFrame,
    doc_terms: DataFrame,
    samples: DataFrame,
    weights: np.ndarray,
    penalty: float,
) -> DataFrame:
    """Add the next search direction, a diagonal Newton step from one aggregation by term."""
    p = predict_proba(_linear_combination("along", weights) + float(weights[0]))
    residuals = samples.withColumns({"error": p - F.col("label"), "bend": p * (1 - p)})
    sums = doc_terms.join(residuals, "row_no").groupBy("term")
    sums = sums.agg(
        F.expr("sum(tf * error) AS slope"), F.expr("sum(tf * tf * bend) AS curvature")
    )
    gradient = F.col("slope") + penalty * _linear_combination("direction", weights)
    step = (-gradient / (F.col("curvature") + penalty)).alias(
        f"direction_{len(weights) - 1}"
    )
    return terms.join(sums, "term").select(*terms.columns, step)


def _gram_matrix(terms: DataFrame, n: int) -> np.ndarray:
    """Compute the pairwise dot products of the first ``n`` search directions."""
    pairs = (sorted((i, j)) for i in range(n) for j in range(n))
    products = ", ".join(
        f"coalesce(sum(direction_{i} * direction_{j}), 0)" for i, j in pairs
    )
    return np.reshape(terms.selectExpr(f"array({products})").first()[0], (n, n))


def _minimize(
    train: DataFrame,
    feature_cols: list[str],
    ridge: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Run damped Newton iterations from ``weights``; ``weights[0]`` is the unpenalized intercept.

    Return the weights and estimated loss after the first step smaller than ``tolerance``.
    """
    ridge = np.pad(ridge, (1, 0))
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(MAX_NEWTON_STEPS):
        candidate = weights - step
        loss, gradient, hessian = _loss_and_derivatives(train, feature_cols, candidate)
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        weights = candidate
        best_loss = loss
        gradient = gradient + ridge @ candidate
        step = np.linalg.lstsq(hessian + ridge, gradient, rcond=None)[0]
        if np.abs(step).max() < tolerance:
            return weights - step, loss - gradient @ step / 2
    raise TonegaugeError(
        f"the logistic fit did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _class_sizes(train: DataFrame) -> tuple[int, int]:
    n_rows, n_positive = train.agg(F.count("*"), total("label")).first()
    if n_positive in (0, n_rows):
        raise SingleClassError()
    return n_rows - n_positive, n_positive


def _loss_and_derivatives(
    train: DataFrame, feature_cols: list[str], weights: np.ndarray
):
    """Compute the summed log loss, gradient and Hessian at ``weights`` in a single pass."""
    x = ["1.0D", *feature_cols]
    log_odds = " + ".join(
        f"{name} * {weight!r}D" for name, weight in zip(x, weights.tolist())
    )
    scored = train.withColumn("_z", F.expr(log_odds)).withColumn(
        "_p", predict_proba(F.col("_z"))
    )
    upper_idx = np.triu_indices(len(x))
    gradient_sql = ", ".join(f"sum((_p - label) * {name})" for name in x)
    hessian_sql = ", ".join(
        f"sum(_p * (1 - _p) * {x[i]} * {x[j]})" for i, j in zip(*upper_idx)
    )
    loss, gradient, upper_triangle = scored.selectExpr(
        "sum(greatest(_z, 0.0D) + log1p(exp(-abs(_z))) - label * _z)",
        f"array({gradient_sql})",
        f"array({hessian_sql})",
    ).first()
    hessian = np.zeros((len(x), len(x)))
    hessian[upper_idx] = hessian.T[upper_idx] = upper_triangle
    return loss, np.array(gradient), hessian
