"""The log of JSON comment events, backed by a Parquet folder or a Kafka topic.

Both backends return records with ``seq`` (a unique position), ``arrived_at`` and ``payload``.
Unless ``is_totally_ordered`` is true, ``seq`` orders records only within a partition.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.operators.ordering import range_slices, with_running_aggregates
from tonegauge.schemas import TOPIC_RECORDS
from tonegauge.session import materialize
from tonegauge.sources.batch_tables import BatchTable
from tonegauge.sources.tables import stream_parquet, scan_or_empty

DEFAULT_TOPIC = "raw_data"
# Maximum number of records read from a topic per micro-batch, per cluster core.
BATCH_RECORDS_PER_CORE = 1 << 19
_KAFKA_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderLog:
    """An event log backed by a Parquet table."""

    spark: SparkSession
    path: str
    is_totally_ordered: ClassVar = True

    def read(self) -> DataFrame:
        """Read all records currently in the log."""
        return scan_or_empty(self.spark, self.path, TOPIC_RECORDS)

    def stream_from_earliest(self) -> DataFrame:
        """Stream all existing and new records."""
        return stream_parquet(self.spark, self.path, TOPIC_RECORDS)

    def stream_from_latest(self, job_root: str) -> DataFrame:
        """Stream the records appended after the job at ``job_root`` first started.

        The starting offset is persisted with the job, so records that arrive during downtime are
        not skipped on restart.
        """
        start_table = BatchTable(self.spark, f"{job_root}/start_position", "seq bigint")
        start_table.write(0, self._end())
        start_seq = start_table.read().first().seq
        records_df = self.stream_from_earliest()
        return (
            records_df
            if start_seq is None
            else records_df.filter(F.col("seq") > start_seq)
        )

    def publish(self, events_df: DataFrame, order: str) -> None:
        """Append each ``payload``, ordered by a unique numeric column. Requires a single writer."""
        last_seq = self._end().first().seq or 0
        events_df = materialize(events_df.select(order, "payload"))
        slices = range_slices(events_df, F.col(order))
        numbered_df = with_running_aggregates(
            events_df, order=[order], slices=slices, sums={"offset": F.lit(1)}
        )
        numbered_df.select(
            (F.col("offset") + last_seq).alias("seq"),
            F.current_timestamp().alias("arrived_at"),
            "payload",
        ).write.mode("append").parquet(self.path)

    def _end(self) -> DataFrame:
        return self.read().agg(F.max("seq").alias("seq"))


@dataclass(frozen=True)
class KafkaLog:
    """An event log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str = DEFAULT_TOPIC
    is_totally_ordered: ClassVar = False

    def read(self) -> DataFrame:
        """Read all records retained in the topic."""
        return self._load(self.spark.read, {"startingOffsets": "earliest"})

    def stream_from_earliest(self) -> DataFrame:
        """Stream all existing and new records."""
        return self._load(self.spark.readStream, self.stream_options("earliest"))

    def stream_from_latest(self, job_root: str) -> DataFrame:
        """Stream the records appended after the job first started. Offsets are checkpointed."""
        return self._load(self.spark.readStream, self.stream_options("latest"))

    def publish(self, events_df: DataFrame, order: str) -> None:
        """Send each ``payload`` without a key. Ordering is preserved only within a partition."""
        values_df = events_df.sortWithinPartitions(order).select(
            F.col("payload").alias("value")
        )
        writer = values_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.topic).save()

    def stream_options(self, starting_offsets: str) -> dict[str, str | int]:
        """Return the reader options for the starting offsets and the micro-batch size limit."""
        max_offsets = (
            BATCH_RECORDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": max_offsets,
        }

    def _load(self, reader, options: dict[str, str | int]) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return to_log_records(reader.options(subscribe=self.topic, **options).load())


EventLog = FolderLog | KafkaLog


def to_log_records(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records. ``seq`` is unique and ordered within a partition."""
    return messages_df.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "seq"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def open_log(spark: SparkSession, location: str) -> EventLog:
    """Return a ``KafkaLog`` for a ``kafka://servers/topic`` URI, otherwise a ``FolderLog``."""
    scheme, _, address = location.partition("://")
    if scheme != "kafka":
        return FolderLog(spark, location)
    servers, _, topic = address.partition("/")
    return KafkaLog(spark, servers, topic or DEFAULT_TOPIC)
