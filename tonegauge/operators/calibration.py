"""Probability calibration: reliability bins and isotonic regression."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.functions.binning import unit_interval_bin
from tonegauge.operators.joins import broadcast_if_small
from tonegauge.operators.ordering import range_slices
from tonegauge.operators.skew import slice_count

# Number of adjacent slices that one task merges at each level of the isotonic fit.
MERGE_FAN_IN = 64


def calibration_bins(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute predicted and observed toxicity and the Brier score per 0.1-wide probability bin."""
    return scored_df.groupBy(*by, unit_interval_bin("probability").alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("toxic_share"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier"),
    )


def isotonic_calibrate(
    train_df: DataFrame, target_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Fit isotonic regression per group of ``train_df`` and add ``calibrated`` to ``target_df``.

    The fit is a step function without interpolation; probabilities below the fitted range use the
    first step. Rows in a group with no training data get null.
    """
    slice_id = range_slices(train_df, F.col("probability"))
    steps = _steps_by_slice(
        _pool_adjacent_violators(train_df, by, slice_id), by, slice_id
    )
    sliced_df = target_df.withColumn("slice", slice_id)
    steps = broadcast_if_small(steps)
    probability = F.col("target.probability")
    join_conditions = [
        F.col(f"target.{key}") == F.col(f"step.{key}") for key in (*by, "slice")
    ]
    join_conditions += [probability >= F.col("lower"), probability < F.col("upper")]
    joined_df = sliced_df.alias("target").join(
        steps.alias("step"), join_conditions, "left"
    )
    return joined_df.select(
        *(f"target.{name}" for name in target_df.columns), "calibrated"
    )


def _pool_adjacent_violators(
    train_df: DataFrame, by: Sequence[str], slice_id: Column
) -> DataFrame:
    """Pool adjacent violators (PAVA) within each slice, then merge slices hierarchically.

    The pooling order does not affect the result, so the fit is exact. With binary labels and
    strictly increasing block means, ``n`` rows reduce to at most about ``n ** (2/3)`` blocks.
    """

    def pool_violators(points: pa.Table) -> pa.Table:
        points = points.sort_by("probability")
        starts, toxic_counts, sizes = [], [], []
        counts = zip(
            points["n_toxic"].to_numpy().tolist(), points["n"].to_numpy().tolist()
        )
        for start, (n_toxic, size) in enumerate(counts):
            while sizes and toxic_counts[-1] * size >= n_toxic * sizes[-1]:
                start = starts.pop()
                n_toxic = n_toxic + toxic_counts.pop()
                size = size + sizes.pop()
            starts.append(start)
            toxic_counts.append(n_toxic)
            sizes.append(size)
        first_rows = points.take(starts).drop_columns(["n_toxic", "n"])
        return first_rows.append_column(
            "n_toxic", pa.array(toxic_counts)
        ).append_column("n", pa.array(sizes))

    counts_by_probability = train_df.groupBy(*by, "probability").agg(
        F.sum("label").alias("n_toxic"), F.count("*").alias("n")
    )
    blocks = counts_by_probability.select(
        *by, "probability", slice_id.alias("slice"), "n_toxic", "n"
    )
    n_slices = slice_count(train_df.sparkSession)
    while True:
        blocks = blocks.groupBy(*by, "slice").applyInArrow(
            pool_violators, blocks.schema
        )
        if n_slices == 1:
            return blocks.drop("slice")
        blocks = blocks.withColumn("slice", F.floor(F.col("slice") / MERGE_FAN_IN))
        n_slices = (n_slices + MERGE_FAN_IN - 1) // MERGE_FAN_IN


def _steps_by_slice(
    blocks: DataFrame, by: Sequence[str], slice_id: Column
) -> DataFrame:
    """Explode each step and its bounds into one row per overlapping slice to allow an equi-join."""
    probability_window = Window.partitionBy(*by).orderBy("probability")
    is_first = F.lag("probability").over(probability_window).isNull()
    last_slice = slice_count(blocks.sparkSession) - 1
    steps = blocks.withColumn("slice", slice_id).select(
        *by,
        F.when(is_first, float("-inf")).otherwise(F.col("probability")).alias("lower"),
        F.lead("probability", default=float("inf"))
        .over(probability_window)
        .alias("upper"),
        (F.col("n_toxic") / F.col("n")).alias("calibrated"),
        F.when(is_first, 0).otherwise(F.col("slice")).alias("first_slice"),
        F.lead("slice", default=last_slice)
        .over(probability_window)
        .alias("last_slice"),
    )
    overlapping_slices = F.explode(F.sequence("first_slice", "last_slice")).alias(
        "slice"
    )
    return steps.select(*by, "lower", "upper", "calibrated", overlapping_slices)
