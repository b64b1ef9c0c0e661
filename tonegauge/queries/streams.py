"""Queries that run each streaming job over all available input."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators.frames import empty_frame, union_all
from tonegauge.plans.rehearsal import simulate_retraining
from tonegauge.plans.release import release_and_score
from tonegauge.queries.common import (
    bronze,
    corpus,
    create_delivery_dir,
    event_log,
    create_empty_lakehouse,
    create_empty_registry,
    load_production_model,
    returns,
    review_records,
)
from tonegauge.schemas import EVENTS, RAW_COMMENTS, SCORE_FIELDS
from tonegauge.session import new_scratch_dir
from tonegauge.sources.csv_files import stream_csv_files, unpack_deliveries
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.tables import read_table, stream_table
from tonegauge.streaming.deliveries import BronzeAppender, ModelUpdater, SilverAppender
from tonegauge.streaming.features import (
    ONLINE_FEATURES,
    EventDeduplicator,
    EventReplay,
    FeatureHistory,
    OnlineFeatureStore,
)
from tonegauge.streaming.requests import FeatureWaiter, ServiceMetrics
from tonegauge.streaming.retraining import DECISIONS_SCHEMA
from tonegauge.streaming.scoring import (
    ALERTS_SCHEMA,
    PREDICTIONS_SCHEMA,
    LiveScorer,
    RepeatOffenderAlerts,
    ToxicityWindows,
)
from tonegauge.streaming.sessions import UserSessions

_REVIEW_COLUMNS = "queue string, note string, likes string"


@returns(f"store_key string, {ONLINE_FEATURES}")
def online_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest features per comment id from the JSON stream into the online store."""
    job = OnlineFeatureStore(spark, new_scratch_dir(spark, "feature-store"))
    return job.catch_up(event_log(spark, data_dir).stream_from_earliest())


@returns(EVENTS)
def replay_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a typed event table by decoding the JSON log from its first record."""
    job = EventReplay(spark, new_scratch_dir(spark, "replay"))
    return job.catch_up(event_log(spark, data_dir).stream_from_earliest())


@returns(f"seq bigint, id string, {ONLINE_FEATURES}")
def stream_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a history of the online features of every event."""
    job = FeatureHistory(spark, new_scratch_dir(spark, "feature-history"))
    return job.catch_up(stream_table(spark, data_dir, "comment_events"))


@returns(EVENTS)
def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried events in the stream, keeping late events and edits."""
    job = EventDeduplicator(spark, new_scratch_dir(spark, "dedup"))
    return job.catch_up(
        stream_table(spark, data_dir, "comment_events", split_backlog=False)
    )


@returns(PREDICTIONS_SCHEMA)
def stream_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every comment in the JSON stream with the production model."""
    job = LiveScorer(
        spark, new_scratch_dir(spark, "scorer"), ModelRegistry.at(spark, data_dir)
    )
    return job.catch_up(event_log(spark, data_dir).stream_from_earliest())


@returns(
    "window_start timestamp, n_events bigint, n_flagged bigint, flagged_share double, "
    "mean_probability double"
)
def stream_toxicity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged comments over ten-minute sliding windows."""
    model = load_production_model(spark, data_dir)
    job = ToxicityWindows(spark, new_scratch_dir(spark, "windows"), model)
    return job.catch_up(stream_table(spark, data_dir, "comment_events"))


@returns(ALERTS_SCHEMA)
def stream_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a user posts three consecutive flagged comments."""
    model = load_production_model(spark, data_dir)
    job = RepeatOffenderAlerts(spark, new_scratch_dir(spark, "offenders"), model)
    return job.catch_up(
        stream_table(spark, data_dir, "comment_events", split_backlog=False)
    )


@returns(
    "user_id string, first_ts timestamp, last_ts timestamp, n_events bigint, total_length bigint, "
    "exclamation_count bigint, n_keyword_events bigint"
)
def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's comments, splitting on gaps of more than thirty minutes."""
    job = UserSessions(spark, new_scratch_dir(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "comment_events"))


@returns(
    "request_id bigint, event_seq bigint, comment_text string, ready_at timestamp, "
    "timed_out boolean"
)
def stream_await_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its features, or mark it as timed out after ten seconds."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("api_requests", "comment_events")
    )
    return FeatureWaiter(spark, new_scratch_dir(spark, "waiter")).catch_up(*streams)


@returns(
    "window_start timestamp, n_requests bigint, n_succeeded bigint, latency_sum_ms bigint"
)
def stream_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and total latency over 15-second tumbling windows."""
    job = ServiceMetrics(spark, new_scratch_dir(spark, "service-metrics"))
    return job.catch_up(stream_table(spark, data_dir, "api_requests"))


@returns(f"comment_text string, first_load_date date, {SCORE_FIELDS}")
def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and append previously unseen texts to silver."""
    job = SilverAppender(spark, new_scratch_dir(spark, "silver"))
    return job.catch_up(stream_csv_files(spark, create_delivery_dir(spark, data_dir)))


@returns(f"load_date date, {RAW_COMMENTS}, {_REVIEW_COLUMNS}")
def stream_mixed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the review tools' CSV files to one bronze table, matching columns by header name."""
    landing_dir = new_scratch_dir(spark, "deliveries")
    unpack_deliveries(review_records(spark, data_dir), landing_dir)
    job = BronzeAppender(spark, new_scratch_dir(spark, "bronze"))
    return union_all(
        [
            job.catch_up(stream_csv_files(spark, landing_dir)),
            empty_frame(spark, _REVIEW_COLUMNS),
        ]
    )


@returns(
    "term string, log_theta_0 double, log_theta_1 double, n_docs_0 bigint, n_docs_1 bigint"
)
def incremental_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the weights on CSV deliveries using the production model's vocabulary."""
    job = ModelUpdater(
        spark, new_scratch_dir(spark, "updater"), load_production_model(spark, data_dir)
    )
    return job.catch_up(stream_csv_files(spark, create_delivery_dir(spark, data_dir)))


@returns("seq bigint, model_version bigint, probability double, prediction int")
def train_promote_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lakehouse, train, register and promote a first model, and score the JSON stream."""
    lakehouse = create_empty_lakehouse(spark)
    registry = create_empty_registry(spark)
    event_source = event_log(spark, data_dir)
    return release_and_score(
        lakehouse, bronze(spark, data_dir), registry, event_source, name="first"
    )


@returns(
    f"period int, serving_version bigint, n_scored bigint, n_flagged bigint, {DECISIONS_SCHEMA}"
)
def continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after each delivery, promote better versions and load them in the running scorer."""
    return simulate_retraining(
        corpus(spark, data_dir),
        union_all(
            [
                read_table(spark, data_dir, "csv_records"),
                review_records(spark, data_dir),
            ]
        ),
        event_log(spark, data_dir).read(),
        ModelRegistry.at(spark, data_dir),
        new_scratch_dir(spark, "retraining"),
    )
