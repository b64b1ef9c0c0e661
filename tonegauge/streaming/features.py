"""Jobs that turn the comment stream into typed events and online features."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.events import store_key
from tonegauge.functions.text import digest, online_feature_columns
from tonegauge.operators.events import (
    accepted_events,
    decode_records,
    event_features,
    with_event_watermark,
    latest_messages,
    storable_events,
)
from tonegauge.operators.requests import lookup_features
from tonegauge.schemas import COMMENT_EVENTS, EVENTS
from tonegauge.sources.batch_tables import DeduplicatedTable, KeyedTable
from tonegauge.streaming.base import AppendJob, EventLogJob
from tonegauge.streaming.steps import SequenceJob

ONLINE_FEATURES = (
    "comment_text string, comment_length int, uppercase_ratio double, exclamation_count int, "
    "toxic_word_count int"
)
_FEATURES_SCHEMA = f"seq bigint, id string, {ONLINE_FEATURES}"


class EventReplay(AppendJob):
    """Decodes log records into a typed event table that downstream jobs can read as a stream."""

    schema = COMMENT_EVENTS

    def transform(self, records: DataFrame) -> DataFrame:
        return accepted_events(decode_records(records))


class FeatureHistory(AppendJob):
    """Appends the online features of every event, including late-arriving ones."""

    schema = _FEATURES_SCHEMA

    def transform(self, events: DataFrame) -> DataFrame:
        return event_features(with_event_watermark(events))


class OnlineFeatureStore(EventLogJob):
    """Upserts the latest event's features for each comment id, from log records or typed events.

    The latest event is the one with the highest ``seq``. If the log is not ``totally_ordered``,
    events are ordered by micro-batch first, then by ``seq``. The store is a table rather than
    streaming state because entries never expire and other jobs need to read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        totally_ordered: bool = True,
    ):
        super().__init__(spark, root, strict)
        self.totally_ordered = totally_ordered
        # The epoch is 0 for a totally ordered log, so readers need not know how the log is ordered.
        schema = f"{_FEATURES_SCHEMA}, epoch bigint"
        precedence = [F.col("epoch"), F.col("seq")]
        self.store = KeyedTable(spark, f"{root}/store", schema, ["id"], precedence)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_raw = "payload" in batch.columns
        epoch = (
            F.lit(0 if self.totally_ordered else batch_id).cast("bigint").alias("epoch")
        )
        with (
            self.usable_events(batch, batch_id) if is_raw else nullcontext(batch)
        ) as events:
            columns = ("seq", "id", *online_feature_columns("message"), epoch)
            self.store.upsert(batch_id, latest_messages(events).select(*columns))

    def result(self) -> DataFrame:
        return self.store.read().select(store_key("id"), "*").drop("seq", "id", "epoch")

    def lookup(self, requests: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Run ``lookup_features`` on the store, resolving latest rows for the requested ids only."""
        stored = self.store.read(among=requests.select(F.col("comment_id").alias("id")))
        return lookup_features(
            requests,
            stored.withColumnRenamed("comment_text", "message"),
            *passthrough_cols,
        )


class EventDeduplicator(SequenceJob):
    """Deduplicates events, keeping the lowest ``seq`` from the first step that contains each one.

    Retries can arrive arbitrarily late, so a hash of every event is retained indefinitely.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.firsts = DeduplicatedTable(spark, f"{root}/events", EVENTS)

    def transform(self, events: DataFrame) -> DataFrame:
        return storable_events(events).select("seq", "id", "user_id", "message", "ts")

    def process_step(self, df: DataFrame, step_id: int) -> None:
        deduplicated = df.groupBy("id", "user_id", "message", "ts").agg(
            F.min("seq").alias("seq")
        )
        content = F.to_json(
            F.struct("id", "user_id", "message", F.unix_micros("ts").alias("ts"))
        )
        self.firsts.append(step_id, deduplicated.withColumn("hash", digest(content)))

    def result(self) -> DataFrame:
        return self.firsts.read()
