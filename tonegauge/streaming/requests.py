"""Jobs that process the prediction service's request stream."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.metrics import total
from tonegauge.functions.requests import DEFAULT_TIMEOUT_SECONDS, success_latency_ms
from tonegauge.functions.times import MICROS_PER_SECOND, interval_start
from tonegauge.operators.events import storable_events
from tonegauge.operators.joins import broadcast_if_small, salted_lookup
from tonegauge.operators.requests import with_first_arrival
from tonegauge.operators.service_metrics import SCRAPE_SECONDS
from tonegauge.session import cached, materialize
from tonegauge.sources import files
from tonegauge.sources.batch_tables import BatchTable, KeyedTable
from tonegauge.streaming.base import BatchJob, StatefulJob, deduplicate_stream

_REQUEST_COLUMNS = ("request_id", "comment_id", "received_at")
_EVENT_COLUMNS = ("seq", "id", "message", "arrived_at")


class _JoinSide(NamedTuple):
    """Column names for one side of the join: join key, timestamp and per-batch time range."""

    key: str
    instant: str
    span: str


_REQUEST_SIDE = _JoinSide("comment_id", "received_at", "asked")
_EVENT_SIDE = _JoinSide("id", "arrived_at", "arrived")


class ServiceMetrics(StatefulJob):
    """Maintains request counts and latency totals per scrape interval, ignoring duplicates."""

    def __init__(
        self, spark: SparkSession, root: str, interval_seconds: int = SCRAPE_SECONDS
    ):
        super().__init__(spark, root)
        self.interval = interval_seconds
        schema = "window_start timestamp, n_requests bigint, n_succeeded bigint, latency_sum_ms bigint"
        self.metrics = KeyedTable(spark, f"{root}/metrics", schema, ["window_start"])

    def transform(self, requests: DataFrame) -> DataFrame:
        window_start = interval_start("received_at", self.interval).alias(
            "window_start"
        )
        latency = success_latency_ms().alias("latency")
        return deduplicate_stream(requests, ["request_id", window_start, latency])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.groupBy("window_start").agg(
            F.count("*").alias("n_requests"),
            F.count("latency").alias("n_succeeded"),
            total("latency").alias("latency_sum_ms"),
        )
        self.metrics.add(batch_id, increments)

    def result(self) -> DataFrame:
        return self.metrics.read()


class FeatureWaiter(BatchJob):
    """Joins each request to the first event for its comment id that arrives within the timeout.

    A watermarked stream-stream join would drop rows when one stream lags and would delay the final
    timeouts, so this job stores both inputs in tables. Each batch reads only the stored rows that
    match its ids and time range, and upserts only the outcomes that change.

    ``timed_out`` is null while a request is pending: until the job reads an event that arrived
    after the request's deadline, or ``catch_up`` has processed all available input.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        wait_seconds: int = DEFAULT_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, root)
        self.wait = wait_seconds
        self.requests = BatchTable(
            spark,
            f"{root}/requests",
            "request_id bigint, comment_id string, received_at timestamp",
        )
        self.events = BatchTable(
            spark,
            f"{root}/events",
            "seq bigint, id string, message string, arrived_at timestamp",
        )
        spans_schema = "batch bigint, asked array<bigint>, arrived array<bigint>"
        self.spans = KeyedTable(spark, f"{root}/spans", spans_schema, ["batch"])
        self.outcomes = KeyedTable(
            spark,
            f"{root}/outcomes",
            "request_id bigint, event_seq bigint, comment_text string, ready_at timestamp, "
            "deadline bigint, read_in bigint",
            keys=["request_id"],
            # Prefer the lowest event_seq, and prefer any match over a timeout.
            precedence=[F.bitwise_not("event_seq")],
        )

    def transform(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        events = storable_events(events).select(*_EVENT_COLUMNS)
        return requests.select(*_REQUEST_COLUMNS).unionByName(
            events, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            requests = batch.filter(F.col("request_id").isNotNull()).select(
                *_REQUEST_COLUMNS
            )
            events = batch.filter(F.col("seq").isNotNull()).select(*_EVENT_COLUMNS)
            self.requests.write(batch_id, requests)
            self.events.write(batch_id, events)

            earlier_requests, earlier_events = self._counterparts(batch, batch_id)
            candidate_requests = materialize(
                requests.unionByName(earlier_requests).distinct()
            )
            self._match(
                candidate_requests,
                events.unionByName(materialize(earlier_events)),
                batch_id,
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        self.start(*streams).awaitTermination()
        for batch_id in self.outcomes.changes.batch_ids()[-1:]:
            files.make_dir(self.spark, f"{self.root}/settled/batch_id={batch_id}")
        return self.result()

    def result(self) -> DataFrame:
        finalized_batch_id = max(
            files.list_partition_numbers(
                self.spark, f"{self.root}/settled", "batch_id"
            ),
            default=-1,
        )
        next_batch_id = max(self.outcomes.changes.batch_ids(), default=-1) + 1
        is_expired = F.col("read_in") <= finalized_batch_id
        if finalized_batch_id + 1 < next_batch_id:
            (latest_arrival,) = (
                self.spans.read(before=next_batch_id)
                .agg(F.max(F.col("arrived")[1]))
                .first()
            )
            is_expired |= F.col("deadline") < F.lit(latest_arrival)
        timed_out = F.when(F.col("event_seq").isNotNull(), False).when(is_expired, True)
        outcomes = self.outcomes.read(before=next_batch_id).withColumn(
            "timed_out", timed_out
        )
        return outcomes.drop("deadline", "read_in")

    def _match(self, requests: DataFrame, events: DataFrame, batch_id: int) -> None:
        """Upsert outcomes for new requests and for existing ones with a first or earlier match."""
        existing = self.outcomes.read(
            before=batch_id, among=requests.select("request_id")
        )
        existing = existing.selectExpr(
            "request_id", "true AS is_known", "event_seq AS known_seq"
        )
        event_seq = F.col("event_seq")
        known_seq = F.col("known_seq")
        is_better_match = (event_seq < known_seq) | (
            event_seq.isNotNull() & known_seq.isNull()
        )
        deadline = F.unix_micros("received_at") + self.wait * MICROS_PER_SECOND
        changes = (
            with_first_arrival(requests, events, self.wait)
            .join(existing, "request_id", "left")
            .filter(F.col("is_known").isNull() | is_better_match)
            .select("request_id", event_seq, deadline.alias("deadline"))
            .withColumn("read_in", F.lit(batch_id).cast("bigint"))
        )
        event_details = events.selectExpr(
            "seq AS event_seq", "message AS comment_text", "arrived_at AS ready_at"
        )
        matches = salted_lookup(
            materialize(changes), event_details, "event_seq", spread_by="request_id"
        )
        self.outcomes.upsert(batch_id, matches)

    def _counterparts(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored requests and events that could join with rows in this batch.

        ``spans`` records each batch's time range, so non-overlapping batches are pruned before
        file listing.
        """
        bounds = batch.agg(
            _time_bounds("received_at").alias("asked"),
            _time_bounds("arrived_at").alias("arrived"),
        )
        self.spans.upsert(
            batch_id, bounds.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        current_bounds = self.spans.changes.scan([batch_id]).first()
        previous_bounds = self.spans.read(before=batch_id)
        wait_micros = self.wait * MICROS_PER_SECOND

        def time_bucket(timestamp_col: str, offset: int = 0) -> Column:
            micros = F.unix_micros(timestamp_col) + offset
            return micros - F.pmod(micros, wait_micros)

        def read_candidates(
            table: BatchTable,
            stored_side: _JoinSide,
            batch_side: _JoinSide,
            offset: int,
        ) -> DataFrame:
            start, end = (
                F.lit(bound).cast("bigint") for bound in current_bounds[batch_side.span]
            )
            start = start - wait_micros
            end = end + wait_micros
            stored_range = F.col(stored_side.span)
            overlapping = previous_bounds.filter(
                (stored_range[0] <= end) & (stored_range[1] >= start)
            ).collect()
            stored = table.scan([row.batch for row in overlapping]).drop("batch_id")
            if not overlapping:
                return stored
            buckets = F.explode(
                F.array(
                    time_bucket(batch_side.instant),
                    time_bucket(batch_side.instant, offset),
                )
            )
            join_keys = batch.select(
                F.col(batch_side.key).alias("wanted_id"), buckets.alias("block")
            ).dropna()
            join_condition = F.col(stored_side.key) == F.col("wanted_id")
            join_condition &= time_bucket(stored_side.instant) == F.col("block")
            in_range = F.col(stored_side.instant).between(
                *map(F.timestamp_micros, (start, end))
            )
            join_keys = broadcast_if_small(join_keys.distinct())
            return stored.filter(in_range).join(join_keys, join_condition, "left_semi")

        return (
            read_candidates(self.requests, _REQUEST_SIDE, _EVENT_SIDE, -wait_micros),
            read_candidates(self.events, _EVENT_SIDE, _REQUEST_SIDE, wait_micros),
        )


def _time_bounds(timestamp_col: str) -> Column:
    return F.array(
        F.min(F.unix_micros(timestamp_col)), F.max(F.unix_micros(timestamp_col))
    )
