"""Match prediction requests to comments in the online store.

No step joins every request to every event with the same id, which would be quadratic for reused
ids. Requests with the same id and timestamp share a lookup key, which is resolved only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.requests import DEFAULT_TIMEOUT_SECONDS, wait_seconds
from tonegauge.functions.times import MICROS_PER_SECOND
from tonegauge.operators.events import storable_events
from tonegauge.operators.frames import union_all
from tonegauge.operators.joins import salted_lookup
from tonegauge.operators.ordering import hot_key_slices, with_running_aggregates
from tonegauge.session import materialize


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and the given columns, dropping duplicate log rows."""
    return requests.select("request_id", *columns).distinct()


def lookup_features(
    requests: DataFrame, store: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Look up each request's text, if any, in a ``store`` of ``id`` and ``message``.

    ``extra_cols`` are additional request columns to include in the output.
    """
    texts = store.select(
        F.col("id").alias("comment_id"), F.col("message").alias("comment_text")
    )
    deduped = materialize(deduplicate_requests(requests, "comment_id", *extra_cols))
    return salted_lookup(deduped, texts, "comment_id", spread_by="request_id").select(
        *deduped.columns,
        "comment_text",
        F.col("comment_text").isNotNull().alias("found")
    )


def await_features(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Match each request to the event it would find by polling the store until its timeout.

    If its id is already stored it gets the latest event, otherwise the first to arrive in time.
    Each request probes the id's timeline twice: at its start time and at its deadline.
    """
    start = F.unix_micros("received_at")
    join_keys = ("comment_id", "received_at", "wait")
    deduped = deduplicate_requests(
        requests.withColumn("wait", wait_seconds()), *join_keys
    )
    deduped = materialize(deduped)
    polls = deduped.select(*join_keys).dropna().filter(F.col("wait") > 0)
    probe_times = F.array(start, start + F.col("wait") * MICROS_PER_SECOND)
    probes = polls.distinct().select("*", F.posexplode(probe_times).alias("look", "at"))
    stored = storable_events(events)
    arrival = F.unix_micros("arrived_at").alias("at")
    arrivals = stored.groupBy(F.col("id").alias("comment_id"), arrival).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("latest_seq")
    )
    traffic = polls.select("comment_id", start.alias("at")).union(
        events.select("id", arrival)
    )
    timeline = with_running_aggregates(
        union_all([probes, arrivals]),
        by=["comment_id"],
        order=["at"],
        slices=hot_key_slices(traffic, ["comment_id"], F.col("at")),
        maxima={"latest_seq": F.col("latest_seq")},
        minima={"first_seq": F.col("first_seq")},
    )
    seq = F.coalesce(
        F.max(F.when(F.col("look") == 0, F.col("latest_seq"))), F.min("first_seq")
    )
    matches = (
        timeline.filter(F.col("look").isNotNull())
        .groupBy(*join_keys)
        .agg(seq.alias("seq"))
    )
    joined = salted_lookup(deduped, matches, *join_keys, spread_by="request_id")
    texts = stored.select("seq", F.col("message").alias("comment_text"))
    return salted_lookup(materialize(joined), texts, "seq", spread_by="request_id")


def prediction_response(scored: DataFrame, label_offset: int = 0) -> DataFrame:
    """Build each scored request's response: a label and probability if ``found``, else an error.

    ``label_offset`` is added to the predicted class, for clients that expect the labels 1 and 2.
    """
    found = F.col("found")
    return scored.select(
        "request_id",
        "comment_id",
        F.when(found, F.col("prediction") + label_offset).alias("toxicity_label"),
        F.when(found, F.col("probability")).alias("toxicity_probability"),
        F.when(
            ~found, F.format_string("comment not processed after %ds", "wait")
        ).alias("error"),
    )


def with_first_arrival(
    requests: DataFrame,
    events: DataFrame,
    timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Add the lowest ``event_seq``, if any, for each request's id between its start and timeout.

    Time is split into blocks of ``timeout_seconds``, so each wait spans the end of one block and
    the start of the next. A backward and a forward running minimum cover these two parts.
    """
    width = timeout_seconds * MICROS_PER_SECOND
    join_keys = ("comment_id", "received_at")
    polls = requests.select(*join_keys).dropna()
    arrivals = (
        storable_events(events)
        .groupBy("id", "arrived_at")
        .agg(F.min("seq").alias("seq"))
    )
    scan_keys = ["id", "block", "forwards"]
    scanned = with_running_aggregates(
        _block_scans(polls.distinct(), arrivals, width),
        by=scan_keys,
        order=["step"],
        slices=hot_key_slices(
            _block_scans(polls, events, width), scan_keys, F.col("step")
        ),
        minima={"event_seq": F.col("seq")},
    )
    probes = scanned.filter(F.col("received_at").isNotNull())
    matches = probes.groupBy(*join_keys).agg(F.min("event_seq").alias("event_seq"))
    return salted_lookup(requests, matches, *join_keys, spread_by="request_id")


def _block_scans(requests: DataFrame, events: DataFrame, width: int) -> DataFrame:
    """Emit each request and event once per scan direction, with ``step`` as the sort key."""

    def explode_times(df: DataFrame, *timestamps: Column) -> DataFrame:
        return df.select(
            "*", F.posexplode(F.array(*timestamps)).alias("forwards", "at")
        )

    start = F.unix_micros("received_at")
    arrival = F.unix_micros("arrived_at")
    ts = F.col("at")
    probes = explode_times(
        requests.withColumn("id", F.col("comment_id")), start, start + width
    )
    return union_all([probes, explode_times(events, arrival, arrival)]).withColumns(
        {
            "block": ts - F.pmod(ts, width),
            "step": F.when(F.col("forwards") == 1, ts).otherwise(-ts),
        }
    )
