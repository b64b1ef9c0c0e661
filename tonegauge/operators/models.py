"""Fitted text models. Weights are stored in DataFrames, so the vocabulary can be any size.

Both model types are linear in a text's L2-normalized TF-IDF weights and share the same scoring
logic: the log odds are ``intercept`` plus the sum of weight times ``coefficient``.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.operators.frames import literal_frame


def log_ratio() -> Column:
    """Return a term's Naive Bayes ``coefficient``: its toxic vs. non-toxic log-likelihood ratio."""
    return (F.col("log_theta_1") - F.col("log_theta_0")).alias("coefficient")


@dataclass(frozen=True)
class NaiveBayesModel:
    """Class priors and a table of ``term``, ``idf``, ``log_theta_0`` and ``log_theta_1``."""

    terms: DataFrame
    log_prior_0: float
    log_prior_1: float
    version: int | None = None

    @property
    def intercept(self) -> float:
        """The prior log odds, which apply to a text with no in-vocabulary terms."""
        return self.log_prior_1 - self.log_prior_0

    @property
    def coefficients(self) -> DataFrame:
        """A DataFrame of ``term``, ``idf`` and ``coefficient``."""
        return self.terms.select("term", "idf", log_ratio())

    def flagging_above(self, threshold: float) -> "NaiveBayesModel":
        """Return a copy with priors adjusted to flag what this model scores above ``threshold``."""
        odds = math.exp(self.intercept) * (1 - threshold) / max(threshold, 1e-12)
        return NaiveBayesModel(self.terms, -math.log1p(odds), -math.log1p(1 / odds))

    def version_column(self) -> Column:
        """Return the ``model_version`` column to store with the model's predictions."""
        return F.lit(self.version).cast("bigint").alias("model_version")


@dataclass(frozen=True)
class LogisticTextModel:
    """An intercept and a table of ``term``, ``idf`` and ``coefficient``."""

    coefficients: DataFrame
    intercept: float

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.coefficients.write.parquet(f"{path}/coefficients")
        spark = self.coefficients.sparkSession
        intercept_df = literal_frame(spark, [(self.intercept,)], "intercept double")
        intercept_df.write.parquet(f"{path}/intercept")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticTextModel":
        """Load a model written by ``save``."""
        intercept = spark.read.parquet(f"{path}/intercept").first().intercept
        return cls(spark.read.parquet(f"{path}/coefficients"), intercept)


TextModel = NaiveBayesModel | LogisticTextModel
