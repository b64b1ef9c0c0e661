"""Base classes for streaming jobs: root directory, checkpointing and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonegauge.errors import ValidationError
from tonegauge.operators.events import accepted_events, decode_records, rejected_records
from tonegauge.operators.frames import repartition_small_scan
from tonegauge.session import cached
from tonegauge.sources.batch_tables import BatchTable
from tonegauge.sources.tables import scan_or_empty

# State that never expires outgrows the heap, so RocksDB is the default here.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Deduplicate a ``StatefulJob`` stream by key, aggregating over each key's first micro-batch.

    This is ``dropDuplicates`` written as an aggregation, so duplicates of a hot key are combined
    before the shuffle. A key is new when its earliest and latest batch timestamps are equal.
    """
    grouped = stream.withColumn("_seen_at", F.current_timestamp()).groupBy(*keys)
    is_new = (F.min("_seen_at") == F.max("_seen_at")).alias("_is_new")
    return grouped.agg(is_new, *agg_exprs).filter("_is_new").drop("_is_new")


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under ``root`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before it reaches the sink."""
        return stream

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``"10 seconds"``, or ``availableNow`` by default."""
        writer = self.transform(*streams).writeStream
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return self._launch(writer.trigger(**trigger))

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Configure the sink and start the query."""


class AppendJob(StreamJob):
    """A stateless job that relies on Spark's exactly-once Parquet sink."""

    schema: str

    def result(self) -> DataFrame:
        return scan_or_empty(self.spark, f"{self.root}/table", self.schema)

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.format("parquet").start(f"{self.root}/table")


class BatchJob(StreamJob):
    """A job that runs batch operators on each micro-batch.

    After a failure, Spark replays the unfinished batch with the same id. To stay idempotent,
    ``process`` reads its tables as they were before that id and writes under that id.
    """

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.foreachBatch(self.process).start()


class StatefulJob(BatchJob):
    """A job with a stateful aggregation; ``process`` receives the rows updated by each batch."""

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        unset_keys = [
            key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return (
                writer.outputMode("update")
                .foreachBatch(self._commit_and_process)
                .start()
            )
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def _commit_and_process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Force evaluation so that state is committed, even if the output is already written.
            batch.count()
            self.process(batch, batch_id)


class EventLogJob(BatchJob):
    """A job that decodes JSON log records and quarantines invalid ones in ``rejects``.

    With ``strict``, an invalid record fails the job.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        super().__init__(spark, root)
        self.strict = strict
        schema = "seq bigint, reason string, payload string"
        self.rejects = BatchTable(spark, f"{root}/rejects", schema)

    @contextmanager
    def usable_events(self, records: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Quarantine a batch's invalid records and yield its valid events."""
        with cached(decode_records(repartition_small_scan(records, "seq"))) as decoded:
            self.rejects.write(batch_id, rejected_records(decoded))
            if self.strict and (rejected := self.rejects.scan([batch_id]).first()):
                raise ValidationError(
                    f"record {rejected.seq} is not a usable event: {rejected.reason}"
                )
            yield accepted_events(decoded)
