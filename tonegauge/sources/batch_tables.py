"""Parquet tables written in numbered batches, so that replaying a batch is idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonegauge.operators.frames import empty_frame, top_per_group, union_all
from tonegauge.operators.joins import broadcast_if_small
from tonegauge.session import cached
from tonegauge.sources import files

_REMOVED = "_removed"


@dataclass(frozen=True)
class BatchTable:
    """A table with one ``batch_id=N`` partition per batch, each written once.

    A batch is committed once Spark writes the ``_SUCCESS`` marker to its folder, so readers never
    see partial output from a failed job.
    """

    spark: SparkSession
    path: str
    schema: str

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        committed_ids = files.list_partition_numbers(
            self.spark, self.path, "batch_id", marker="_SUCCESS"
        )
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def write(
        self, batch_id: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self.folder(batch_id), "overwrite", partition_by)

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = f"{self.schema}, batch_id bigint"
        if not batch_ids:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.scan(self.batch_ids(before)).drop("batch_id")

    def read_newest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables in which each batch is a full snapshot."""
        return self.scan(self.batch_ids(before)[-1:]).drop("batch_id")

    def folder(self, batch_id: int) -> str:
        """Return the partition path of a batch."""
        return f"{self.path}/batch_id={batch_id}"


class _Part(NamedTuple):
    """One folder of a keyed table, identified by its compaction level and latest batch ID."""

    level: int
    batch_id: int


class KeyedTable:
    """A table with one current row per non-null key, for storage without ``MERGE`` support.

    An upsert writes only the changed rows, as one part. Every ``fan_in`` parts are compacted into
    one part at the next level, which keeps both write and read amplification low.
    The row with the highest ``precedence`` is current, with ties resolved by the latest batch.
    Compacted files are sorted by ``sort_by`` (default: the keys), so filters can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        fan_in: int = 16,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.fan_in = fan_in
        self.sort_by = list(sort_by or keys)
        self.changes = self._level(0)

    def upsert(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete ``removed``. Keys must be unique across both inputs."""
        changes_df = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.withColumn(_REMOVED, F.lit(True))
            )
        self.changes.write(batch_id, changes_df)
        level = 0
        while self._merge_level(level, batch_id):
            level += 1

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add ``deltas_df`` to the stored totals. All non-key columns must be sums."""
        sums = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.keys
        ]
        with cached(deltas_df):
            stored_df = self.read(before=batch_id, among=deltas_df.select(*self.keys))
            self.upsert(
                batch_id,
                deltas_df.unionByName(stored_df).groupBy(*self.keys).agg(*sums),
            )

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
        on: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch ``before``.

        ``among`` filters the result with a semi join, on its key columns or on the condition
        ``on``. ``where`` is pushed down to the scan. Either condition, once true for a key, must
        stay true for that key's later rows.

        The full table is never shuffled as long as ``among`` (or, if it is omitted, the keys of
        the newer parts) fits within the broadcast threshold.
        """
        parts = self._live_parts(before)

        def scan(selected: Sequence[_Part]) -> DataFrame:
            return (
                self._scan(selected)
                if where is None
                else self._scan(selected).filter(where)
            )

        df = scan(parts)
        if parts and among is not None:
            join_condition = among.columns if on is None else on
            df = df.join(
                broadcast_if_small(among.distinct()), join_condition, "left_semi"
            )
            df = self._current(df) if len(parts) > 1 else df
        elif len(parts) > 1:
            base_df = scan(parts[:1])
            changes_df = scan(parts[1:])
            changed_keys_df = broadcast_if_small(changes_df.select(*self.keys))
            if self.precedence:
                changes_df = changes_df.unionByName(
                    base_df.join(changed_keys_df, self.keys, "left_semi")
                )
            df = base_df.join(changed_keys_df, self.keys, "left_anti").unionByName(
                self._current(changes_df)
            )
        return df.filter(~F.col(_REMOVED)).select(
            *StructType.fromDDL(self.schema).names
        )

    def superseded_folders(self) -> list[str]:
        """List obsolete folders for a retention job to remove; this class never deletes files.

        Excludes the latest batch's folders and the preceding snapshot, which a replay needs.
        """
        latest_batch_id = max(self.changes.batch_ids(), default=0)
        required_parts = set(self._live_parts(before=latest_batch_id))
        return [
            self._level(level).folder(batch_id)
            for level in self._levels()
            for batch_id in self._level(level).batch_ids(before=latest_batch_id)
            if (level, batch_id) not in required_parts
        ]

    def _merge_level(self, level: int, batch_id: int) -> bool:
        """Compact a level if it is full, and return whether any higher level has parts."""
        live_parts = self._live_parts(before=batch_id + 1)
        level_parts = [part for part in live_parts if part.level == level]
        has_older = live_parts[0].level > level
        if len(level_parts) < self.fan_in:
            return has_older
        merged_df = self._current(self._scan(level_parts))
        # Keep tombstones for as long as an older part may contain the deleted row.
        compacted_df = merged_df if has_older else merged_df.filter(~F.col(_REMOVED))
        self._level(level + 1).write(
            batch_id, compacted_df.sortWithinPartitions(*self.sort_by)
        )
        return True

    def _live_parts(self, before: int | None) -> list[_Part]:
        """Return the parts not superseded by compaction, oldest first."""
        parts = []
        for level in reversed(self._levels()):
            last_compacted_id = parts[-1].batch_id if parts else -1
            batch_ids = self._level(level).batch_ids(before)
            parts += [
                _Part(level, batch_id)
                for batch_id in batch_ids
                if batch_id > last_compacted_id
            ]
        return parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return union_all(
            self._level(level).scan(
                [part.batch_id for part in parts if part.level == level]
            )
            for level in sorted({part.level for part in parts}) or [0]
        )

    def _current(self, df: DataFrame) -> DataFrame:
        order = [
            column.desc_nulls_last() for column in (*self.precedence, F.col("batch_id"))
        ]
        return top_per_group(df, self.keys, order, 1, "_place").drop("_place")

    def _levels(self) -> list[int]:
        return files.list_partition_numbers(self.spark, self.path, "level")

    def _level(self, level: int) -> BatchTable:
        schema = f"{self.schema}, {_REMOVED} boolean"
        return BatchTable(self.spark, f"{self.path}/level={level}", schema)


class DeduplicatedTable:
    """An append-only table deduplicated on the binary column ``hash``.

    The hashes are also indexed in a separate compacted table, which each new batch is checked
    against. This avoids listing earlier batches and, for a small batch, shuffling their hashes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.rows = BatchTable(spark, f"{path}/rows", f"{schema}, hash binary")
        self.hashes = KeyedTable(spark, f"{path}/hashes", "hash binary", ["hash"])

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append rows not seen in an earlier batch. Hashes must be unique within ``df``."""
        with cached(df):
            self.rows.write(batch_id, self.unseen(df, before=batch_id))
        self.hashes.upsert(batch_id, self.rows.scan([batch_id]).select("hash"))

    def unseen(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``df`` whose hash is not yet stored."""
        return df.join(
            self.hashes.read(before, among=df.select("hash")), "hash", "left_anti"
        )

    def read(self) -> DataFrame:
        """Read all rows, without the ``hash`` column."""
        return self.rows.read().drop("hash")
