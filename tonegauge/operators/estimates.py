"""Approximate evaluation metrics with error bounds or confidence intervals."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.operators.evaluation import roc_auc
from tonegauge.operators.frames import limit_sketch_partitions
from tonegauge.operators.splits import SEED

SKETCH_ACCURACY = 2_000


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], n_points: int = 500
) -> DataFrame:
    """Estimate ROC AUC in one pass, shuffling only a quantile sketch per group and class.

    Each class is approximated by ``n_points`` evenly spaced quantiles. The CDF error is at most
    ``1 / (2 * n_points) + 1 / SKETCH_ACCURACY``, and the AUC error is at most twice that (0.003
    by default), regardless of clustered or tied scores.
    """
    percentiles = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )
    sketches = (
        limit_sketch_partitions(scored)
        .groupBy(*by, "label")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("probability", percentiles, SKETCH_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    is_positive = F.col("label") == 1
    score_counts = (
        sketches.select(*by, "label", "n", F.explode("quantiles").alias("cutoff"))
        .repartition(*by)
        .groupBy(*by, "cutoff")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("n")).otherwise(0)).alias("n_positive"),
            F.max(F.when(~is_positive, F.col("n")).otherwise(0)).alias("n_negative"),
        )
    )
    tp = F.sum("positives").over(Window.partitionBy(*by).orderBy(F.desc("cutoff")))
    class_sizes = [F.max(name).alias(name) for name in ("n_positive", "n_negative")]
    return (
        score_counts.withColumn("hits", tp)
        .groupBy(*by)
        .agg(*class_sizes, roc_auc().alias("approx_auc"))
    )


def recall_interval(
    scored: DataFrame, by: Sequence[str], n_resamples: int = 2_000, seed: int = SEED
) -> DataFrame:
    """Compute recall with a reproducible 95% percentile bootstrap confidence interval.

    When ``n`` positives are sampled with replacement, the true positive count is
    Binomial(n, recall). Each resample is therefore a single draw, and the data is read only once.
    """

    @F.pandas_udf("recall_low double, recall_high double")
    def bootstrap_ci(
        n_positive: pd.Series, recall: pd.Series, group_seed: pd.Series
    ) -> pd.DataFrame:
        intervals = []
        for n, p, key in zip(n_positive, recall, group_seed):
            tp_samples = np.random.default_rng([seed, key]).binomial(n, p, n_resamples)
            intervals.append(np.quantile(tp_samples / n, [0.025, 0.975]))
        return pd.DataFrame(intervals, columns=["recall_low", "recall_high"])

    positives = scored.where(F.col("label") == 1).groupBy(*by)
    observed = positives.agg(
        F.count("*").alias("n_positive"), F.avg("prediction").alias("recall")
    )
    group_seed = F.shiftrightunsigned(F.xxhash64(*by), 1)
    interval = bootstrap_ci("n_positive", "recall", group_seed).alias("bounds")
    return observed.select("*", interval).select(*observed.columns, "bounds.*")
