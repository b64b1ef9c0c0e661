"""Encoding, decoding, online features and data quality checks for comment events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions import text
from tonegauge.functions.events import (
    decode_event,
    encode_event,
    parse_event_time,
    feature_record,
    request_id,
)
from tonegauge.functions.times import MICROS_PER_SECOND
from tonegauge.operators.joins import salted_lookup
from tonegauge.operators.ordering import (
    hot_key_slices,
    range_slices,
    with_running_aggregates,
)
from tonegauge.session import materialize

ALLOWED_LATENESS_SECONDS = 5


def request_events(requests: DataFrame) -> DataFrame:
    """Encode distinct requests as a JSON ``payload``, with a deterministic fallback comment id."""
    selected = requests.select(
        "request_id", "comment_id", "user_id", "message", "received_at"
    )
    event_id = F.coalesce("comment_id", request_id("request_id"))
    payload = encode_event(
        event_id, F.col("user_id"), F.col("message"), F.col("received_at")
    )
    return selected.distinct().select("request_id", payload.alias("payload"))


def decode_records(records: DataFrame) -> DataFrame:
    """Parse log records into event columns, adding a rejection ``reason`` for invalid records."""
    # The generator blocks predicate pushdown, which would parse each payload repeatedly.
    parsed = records.select(
        "*", F.explode(F.array(decode_event("payload"))).alias("event")
    )
    events = parsed.select("*", "event.*").withColumn(
        "ts", parse_event_time(F.col("ts"))
    )
    reason = (
        F.when(F.col("event").isNull(), "malformed")
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("message").isNull(), "no_message")
        .when(F.col("ts").isNull(), "bad_ts")
    )
    return events.withColumn("reason", reason).drop("event")


def accepted_events(decoded: DataFrame) -> DataFrame:
    """Return the decoded events that passed validation."""
    valid = decoded.filter(F.col("reason").isNull())
    return valid.select("seq", "id", "user_id", "message", "ts", "arrived_at")


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return invalid records with their raw payload and first rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "seq", "reason", "payload"
    )


def storable_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null id and message, as required by the online store."""
    return events.filter(F.col("id").isNotNull() & F.col("message").isNotNull())


def with_event_watermark(
    events: DataFrame, seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Set an event-time watermark on ``ts``. Stateless operators do not drop late events."""
    return events.withWatermark("ts", f"{seconds} seconds")


def event_features(events: DataFrame) -> DataFrame:
    """Compute online features for each storable event in a batch or streaming DataFrame."""
    return storable_events(events).select(
        "seq", "id", *text.online_feature_columns("message")
    )


def latest_messages(events: DataFrame) -> DataFrame:
    """Return the latest message per id by arrival, not event time, matching the online store."""
    latest = F.max(F.struct("seq", "message")).alias("latest")
    return storable_events(events).groupBy("id").agg(latest).select("id", "latest.*")


def feature_records(events: DataFrame) -> DataFrame:
    """Build one key and field map per id for bulk loading into the online key-value store."""
    features = event_features(latest_messages(events))
    return features.select(*feature_record("id", features.drop("seq", "id").columns))


def uppercase_ratio_mismatches(events: DataFrame) -> DataFrame:
    """Return events whose gold (ASCII) and online (Unicode) uppercase ratios differ."""
    count_diff = text.count_uppercase_unicode("message") - text.count_uppercase_ascii(
        "message"
    )
    has_non_ascii = F.octet_length("message") > F.length("message")
    return events.filter(has_non_ascii & (count_diff > 0)).select(
        "seq",
        text.uppercase_ratio_ascii("message").alias("batch_ratio"),
        text.uppercase_ratio_unicode("message").alias("stream_ratio"),
        count_diff.alias("extra_capitals"),
    )


def id_collisions(events: DataFrame) -> DataFrame:
    """Find ids with multiple distinct messages and count the overwrites that changed a message."""
    writes = storable_events(events).select(
        "id", "seq", "user_id", text.digest("message").alias("text")
    )
    # Most ids occur once, so filter them out before the sort and the two distinct counts.
    duplicate_ids = events.groupBy("id").count().filter(F.col("count") > 1)
    candidates = salted_lookup(writes, duplicate_ids, "id", spread_by="seq").dropna(
        subset="count"
    )
    candidates = materialize(candidates.drop("count"))
    with_previous = with_running_aggregates(
        candidates,
        by=["id"],
        order=["seq"],
        slices=hot_key_slices(candidates, ["id"], F.col("seq")),
        maxima={"previous": F.struct("seq", "text")},
        exclusive=True,
    )
    return (
        with_previous.groupBy("id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("text").alias("n_messages"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.col("text") != F.col("previous.text")).alias("n_overwrites"),
        )
        .filter(F.col("n_messages") > 1)
    )


def late_events(
    events: DataFrame, seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Return events that lag the maximum event time of earlier arrivals by over ``seconds``."""
    event_times = events.select("seq", "ts").filter(F.col("ts").isNotNull())
    slices = range_slices(event_times, F.col("seq"))
    with_max_ts = with_running_aggregates(
        event_times, order=["seq"], slices=slices, maxima={"newest_ts": F.col("ts")}
    )
    lag_micros = F.unix_micros("newest_ts") - F.unix_micros("ts")
    late = with_max_ts.filter(lag_micros > seconds * MICROS_PER_SECOND)
    return late.withColumn("behind_ms", F.call_function("div", lag_micros, F.lit(1000)))
