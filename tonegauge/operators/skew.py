"""Detect hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.binning import numeric_array_literal, search_sorted
from tonegauge.operators.frames import task_count

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 8
MAX_SLICES = 1 << 16
KEY_BUCKETS_PER_SLICE = 16


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices, which scales with cluster settings rather than data size."""
    return min(SLICES_PER_TASK * task_count(spark), MAX_SLICES)


class HotKeys:
    """Detects keys with more rows than fit in one slice, using a single counting pass.

    Keys are counted in a fixed number of hash buckets. A hot key always makes its bucket hot; the
    few other keys in that bucket are false positives, which only cost some extra work.
    """

    def __init__(self, df: DataFrame, keys: Sequence[Column | str]):
        n_slices = slice_count(df.sparkSession)
        self._bucket = F.pmod(F.xxhash64(*keys), n_slices * KEY_BUCKETS_PER_SLICE)
        counts = (
            df.groupBy(self._bucket.alias("bucket")).count().toArrow().sort_by("bucket")
        )
        buckets, sizes = (column.to_numpy() for column in counts.columns)
        rows_per_slice = sizes.sum() // n_slices + 1
        hot_mask = sizes > rows_per_slice
        self.n_rows = int(sizes[hot_mask].sum())
        self._buckets = buckets[hot_mask].tolist()
        self._slices = (sizes[hot_mask] // rows_per_slice + 1).tolist()

    def is_hot(self) -> Column:
        """Return whether a row's key is in a hot bucket."""
        return self._bucket.isin(self._buckets)

    def slices_needed(self) -> Column:
        """Return the number of slices to spread a row's key across; 1 unless the key is hot."""
        position = search_sorted(self._buckets, self._bucket, "bigint")
        n_slices = F.get(numeric_array_literal(self._slices, "int"), position - 1)
        return F.when(self.is_hot(), n_slices).otherwise(1)
