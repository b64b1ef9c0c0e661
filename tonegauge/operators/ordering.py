"""Exact running aggregates over groups of any size.

A plain window sends a whole group to one task. This module range-partitions each group into
slices, aggregates each slice to one row and computes running aggregates over those few rows. Each
slice then runs its own window, seeded with the carry-over from the preceding slices.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonegauge.functions.binning import search_sorted
from tonegauge.operators.skew import HotKeys, slice_count

SAMPLES_PER_SLICE = 32

_SLICE = "_slice"
_CARRY = "_carry"
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def range_slices(df: DataFrame, value: Column) -> Column:
    """Return slice ids that range-partition ``df`` roughly evenly by a numeric ``value``.

    Boundaries come from a fixed-size sample, which affects the balance but never the result.
    They are literals in the plan, so slicing is deterministic across task retries. Equal values
    share a slice, so pre-aggregate ties if a single value can be frequent.
    """
    return _sampled_slices(df, value, df.count())


def hot_key_slices(
    df: DataFrame, keys: Sequence[Column | str], value: Column
) -> Column:
    """Return ``range_slices`` for groups larger than one slice, and null for all others.

    When nearly all groups are small, as with authors or ids, slicing them would double the work.
    """
    hot = HotKeys(df, keys)
    if not hot.n_rows:
        return F.lit(None).cast("int")
    return F.when(
        hot.is_hot(), _sampled_slices(df.filter(hot.is_hot()), value, hot.n_rows)
    )


def hash_slices(spark: SparkSession, hex_hash: str) -> Column:
    """Return slice ids that range-partition a hex hash. Hashes are uniform, so no data is read."""
    prefix = F.conv(F.substring(hex_hash, 1, 8), 16, 10).cast("bigint")
    return _as_non_nullable(F.shiftright(prefix * slice_count(spark), 32))


def with_running_aggregates(
    df: DataFrame,
    *,
    order: Sequence[Column | str],
    slices: Column,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    exclusive: bool = False,
) -> DataFrame:
    """Add named running sums, maxima and minima, ordered by ``order`` within each ``by`` group.

    The frame includes the current row and its ties, or only preceding rows if ``exclusive``. Each
    sum also adds ``<name>_total`` for the whole group. ``slices`` must be non-decreasing along
    ``order``; a group with a null slice is not split. ``df`` is read twice, so materialize it if
    it is expensive to compute.
    """
    sums = {name: F.coalesce(value, F.lit(0)) for name, value in (sums or {}).items()}
    agg_specs = ((F.sum, sums), (F.max, maxima or {}), (F.min, minima or {}))
    agg_fns = {name: agg_fn for agg_fn, values in agg_specs for name in values}
    inputs = {name: value for _, values in agg_specs for name, value in values.items()}
    sliced = df.withColumns({_SLICE: slices, **inputs})

    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(*_ALL_ROWS)
    carry_rows = (
        sliced.filter(F.col(_SLICE).isNotNull())
        .groupBy(*by, _SLICE)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *by,
            _SLICE,
            F.lit(True).alias(_CARRY),
            *(
                agg_fn(name).over(preceding_slices).alias(name)
                for name, agg_fn in agg_fns.items()
            ),
            *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in sums),
        )
    )

    window = Window.partitionBy(*by, _SLICE).orderBy(F.desc_nulls_last(_CARRY), *order)
    if exclusive:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    results = {name: agg_fn(name).over(window) for name, agg_fn in agg_fns.items()}
    for name in sums:
        unsliced_total = F.sum(name).over(window.rowsBetween(*_ALL_ROWS))
        results[f"{name}_total"] = F.coalesce(
            F.max(f"{name}_total").over(window), unsliced_total
        )
        results[name] = F.coalesce(results[name], F.lit(0))
    return (
        sliced.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(results)
        .filter(F.col(_CARRY).isNull())
        .drop(_SLICE, _CARRY)
    )


def cumulative_counts(
    counts: DataFrame, by: Sequence[str], slices: Column
) -> DataFrame:
    """Compute the cumulative distribution of a frequency table with ``value`` and count ``n``.

    Adds ``n_upto`` (the count at or below the value), ``n_all`` and the group's ``mean``.
    """
    sums = {"n_upto": F.col("n"), "mass": F.col("value").cast("double") * F.col("n")}
    return with_running_aggregates(
        counts, order=["value"], slices=slices, by=by, sums=sums
    ).select(
        *counts.columns,
        "n_upto",
        F.col("n_upto_total").alias("n_all"),
        F.try_divide("mass_total", "n_upto_total").alias("mean"),
    )


def _sampled_slices(df: DataFrame, value: Column, n_rows: int) -> Column:
    n = slice_count(df.sparkSession)
    numeric_value = value.cast("double")
    fraction = min(1.0, n * SAMPLES_PER_SLICE / max(n_rows, 1))
    sample = (
        df.select(numeric_value.alias("value"))
        .dropna()
        .sample(fraction, seed=0)
        .toArrow()
    )
    values = np.sort(sample["value"].to_numpy())
    boundaries = (
        np.unique(values[np.arange(1, n) * len(values) // n]) if len(values) else values
    )
    return _as_non_nullable(search_sorted(boundaries.tolist(), numeric_value))


def _as_non_nullable(slices: Column) -> Column:
    """Make the slice ids non-nullable.

    This lets the optimizer drop the null filter in ``with_running_aggregates``, so that its two
    reads can share a shuffle.
    """
    return F.coalesce(slices, F.lit(0))
