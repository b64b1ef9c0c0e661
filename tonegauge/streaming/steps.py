"""Jobs that process a backlog in ordered steps of bounded size.

Spark splits a backlog by file modification time, which gives no reliable order for files written
together. These jobs take all pending input in one micro-batch and split it into steps themselves.
Each step is committed separately, so only the unfinished step is retried after a failure.
"""

import math
from abc import abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.binning import search_sorted
from tonegauge.functions.metrics import total
from tonegauge.sources import files
from tonegauge.sources.batch_tables import BatchTable
from tonegauge.sources.csv_files import load_date_of, read_csv_files
from tonegauge.sources.tables import get_max_batch_bytes, parquet_scan
from tonegauge.streaming.base import BatchJob

STEPS_PER_BATCH = 10**9

_ROW_OVERHEAD_BYTES = 64

Step = Callable[[], DataFrame]


class SteppedJob(BatchJob):
    """A job that splits each micro-batch into steps, with step ids increasing from 1."""

    @abstractmethod
    def process_step(self, df: DataFrame, step_id: int) -> None:
        """Process one step. Like ``process``, this must be idempotent for a given id."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        progress_dir = f"{self.root}/progress/batch_id={batch_id}"
        # Persist the size limit so a replay produces the same steps, even on a resized cluster.
        (max_bytes,) = files.list_partition_numbers(
            self.spark, progress_dir, "budget"
        ) or [get_max_batch_bytes(self.spark)]
        files.make_dir(self.spark, f"{progress_dir}/budget={max_bytes}")
        completed_steps = set(
            files.list_partition_numbers(self.spark, progress_dir, "step")
        )
        for step_number, load_step in enumerate(
            self._steps(batch, batch_id, max_bytes), 1
        ):
            if step_number not in completed_steps:
                self.process_step(load_step(), batch_id * STEPS_PER_BATCH + step_number)
                files.make_dir(self.spark, f"{progress_dir}/step={step_number}")

    @abstractmethod
    def _steps(self, batch: DataFrame, batch_id: int, max_bytes: int) -> Iterator[Step]:
        """Yield a DataFrame loader for each step. Steps must be deterministic across replays."""


class DeliveryJob(SteppedJob):
    """A job that consumes ``stream_csv_files`` in steps of whole files, ordered by load date."""

    keep_extra = False
    one_step_per_load = False

    def _steps(self, batch: DataFrame, batch_id: int, max_bytes: int) -> Iterator[Step]:
        keyed_paths, n_bytes = [], 0
        for load_date, path, file_size in sorted(
            (load_date_of(row.path), *row) for row in batch.collect()
        ):
            keyed_paths.append(
                (load_date if self.one_step_per_load else n_bytes // max_bytes, path)
            )
            n_bytes += file_size
        for _, group in groupby(keyed_paths, key=lambda entry: entry[0]):
            paths = [path for _, path in group]
            yield partial(
                read_csv_files, self.spark, paths, self.keep_extra, dated=True
            )


class SequenceJob(SteppedJob):
    """A job that processes events with ``seq`` and ``message`` in ascending ranges of ``seq``.

    A backlog over the size limit is first staged and partitioned by range, so no step scans it all.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._backlogs = BatchTable(spark, f"{root}/backlog", "seq bigint")

    def _steps(self, batch: DataFrame, batch_id: int, max_bytes: int) -> Iterator[Step]:
        if not self._backlogs.has(batch_id):
            (n_bytes,) = batch.agg(
                total(F.octet_length("message") + _ROW_OVERHEAD_BYTES)
            ).first()
            n_steps = math.ceil(n_bytes / max_bytes)
            if n_steps <= 1:
                yield lambda: batch
                return
            quantiles = [step_number / n_steps for step_number in range(1, n_steps)]
            (boundaries,) = batch.agg(
                F.percentile_approx("seq", quantiles, 100 * n_steps)
            ).first()
            bucketed = batch.withColumn(
                "step", search_sorted(boundaries, F.col("seq"), "bigint")
            )
            self._backlogs.write(batch_id, bucketed, partition_by="step")
        backlog_dir = self._backlogs.folder(batch_id)
        schema = batch.schema.toDDL()
        for step_number in files.list_partition_numbers(
            self.spark, backlog_dir, "step"
        ):
            yield partial(
                parquet_scan, self.spark, f"{backlog_dir}/step={step_number}", schema
            )
