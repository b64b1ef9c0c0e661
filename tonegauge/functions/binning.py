"""Column expressions for binning numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_interval_bin(col_name: str) -> Column:
    """Bucket values in [0, 1] into equal-width bins 0 to 9; values >= 1 fall in bin 9."""
    return F.least(F.floor(F.col(col_name) * 10), F.lit(9)).cast("int")


def numeric_array_literal(values: Sequence[float | None], data_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    serialized = ",".join("" if value is None else repr(value) for value in values)
    return F.split(F.lit(serialized), ",").try_cast(f"array<{data_type}>")


def search_sorted(
    bounds: Sequence[float], value: Column, data_type: str = "double"
) -> Column:
    """Count the ascending ``bounds`` that are <= ``value`` by binary search; return 0 for null."""
    if not bounds:
        return F.lit(0)
    bounds_array = numeric_array_literal(bounds, data_type)
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
