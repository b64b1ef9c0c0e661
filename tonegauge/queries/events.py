"""Batch queries over the event log and the online store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonegauge.functions.events import format_event_time
from tonegauge.operators import requests as request_operators
from tonegauge.operators.events import (
    decode_records,
    feature_records,
    id_collisions,
    late_events,
    latest_messages,
    uppercase_ratio_mismatches,
    rejected_records,
    request_events,
)
from tonegauge.queries.common import (
    event_log,
    events,
    requests,
    returns,
    write_and_read_back,
)
from tonegauge.session import new_scratch_dir
from tonegauge.sources.event_log import FolderLog


@returns("id string, user_id string, message string, ts string, payload string")
def publish_comment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's comment to an event log and read the events back."""
    log = FolderLog(spark, new_scratch_dir(spark, "event-log"))
    log.publish(request_events(requests(spark, data_dir)), order="request_id")
    return decode_records(log.read()).withColumn("ts", format_event_time("ts"))


@returns("seq bigint, reason string, payload string")
def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event log records with their rejection reasons."""
    return write_and_read_back(
        rejected_records(decode_records(event_log(spark, data_dir).read())), "rejects"
    )


@returns("store_key string, field_name string, text_value string, number_value double")
def feature_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the online store as (key, field map) records and return one row per field."""
    export_df = write_and_read_back(
        feature_records(events(spark, data_dir)), "feature-records"
    )
    fields_df = export_df.select(
        "store_key", F.explode("fields").alias("field_name", "value")
    )
    is_text = F.col("field_name") == "comment_text"
    value = F.col("value")
    return fields_df.withColumn("text_value", F.when(is_text, value)).withColumn(
        "number_value", F.when(~is_text, value.try_cast("double"))
    )


@returns("request_id bigint, comment_id string, comment_text string, found boolean")
def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's text in the online store, keeping unmatched requests."""
    store_df = latest_messages(events(spark, data_dir))
    return request_operators.lookup_features(requests(spark, data_dir), store_df)


@returns(
    "id string, n_events bigint, n_messages bigint, n_users bigint, n_overwrites bigint"
)
def short_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID collisions where one comment overwrote another in the online store."""
    return id_collisions(events(spark, data_dir))


@returns("seq bigint, ts timestamp, newest_ts timestamp, behind_ms bigint")
def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that exceed the allowed lateness of five seconds."""
    return late_events(events(spark, data_dir))


@returns("seq bigint, batch_ratio double, stream_ratio double, extra_capitals int")
def feature_parity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose uppercase ratio differs between gold and the online store."""
    return uppercase_ratio_mismatches(events(spark, data_dir))
