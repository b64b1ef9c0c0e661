"""Job entry points, parameterized by input and output locations."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tonegauge.errors import TonegaugeError
from tonegauge.operators.events import feature_records, request_events
from tonegauge.operators.layers import rated_corpus
from tonegauge.operators.quality import raise_on_failure
from tonegauge.plans import refinery, serving
from tonegauge.plans.deliveries import (
    merge_into_gold,
    publish_valid_loads,
    refresh_from_deliveries,
)
from tonegauge.plans.release import release_and_score
from tonegauge.plans.training import train_and_register, version_lineage
from tonegauge.queries import all_queries
from tonegauge.schemas import API_REQUESTS, COMMENT_EVENTS
from tonegauge.sources.csv_files import scan_csv, stream_csv_files
from tonegauge.sources.event_log import open_log
from tonegauge.sources.lakehouse import GOLD, Lakehouse, scan_published_table
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.run_log import RunLog
from tonegauge.sources.tables import parquet_scan, stream_parquet
from tonegauge.streaming.base import StreamJob
from tonegauge.streaming.deliveries import BronzeAppender, ModelUpdater, SilverAppender
from tonegauge.streaming.features import (
    EventDeduplicator,
    EventReplay,
    FeatureHistory,
    OnlineFeatureStore,
)
from tonegauge.streaming.requests import FeatureWaiter, ServiceMetrics
from tonegauge.streaming.retraining import Retrainer
from tonegauge.streaming.scoring import (
    LiveScorer,
    RepeatOffenderAlerts,
    ToxicityWindows,
)
from tonegauge.streaming.sessions import UserSessions

Stage = Literal["Staging", "Production", "Archived"]
StartingOffsets = Literal["earliest", "latest"]

MAX_DISPLAY_ROWS = 100
COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


@command
def ingest(spark: SparkSession, *, csv: str, lake: str, keep_extra: bool = False):
    """Overwrite the bronze table with data from CSV files."""
    refinery.ingest(Lakehouse(spark, lake), csv, keep_extra)


@command
def inspect_bronze(spark: SparkSession, *, lake: str, bronze: str | None = None):
    """Report data quality issues in bronze and quarantine the rows that silver will drop."""
    lakehouse = Lakehouse(spark, lake)
    refinery.quarantine_rejects(lakehouse, _read_bronze(lakehouse, bronze))
    _write_or_show(refinery.validate_bronze(lakehouse, _read_bronze(lakehouse, bronze)))


@command
def silver(
    spark: SparkSession,
    *,
    lake: str,
    bronze: str | None = None,
    catalog: str | None = None,
):
    """Overwrite silver.comments with comments that have valid scores, deduplicated by text."""
    lakehouse = Lakehouse(spark, lake, catalog)
    refinery.build_silver(lakehouse, _read_bronze(lakehouse, bronze))


@command
def validate(spark: SparkSession, *, lake: str, catalog: str | None = None):
    """Validate silver, save the report, and fail unless every check passes."""
    report = refinery.validate_silver(Lakehouse(spark, lake, catalog))
    _write_or_show(report)
    raise_on_failure(report)


@command
def gold(spark: SparkSession, *, lake: str, catalog: str | None = None):
    """Rebuild gold.comment_features from silver."""
    refinery.build_gold(Lakehouse(spark, lake, catalog))


@command
def refine(
    spark: SparkSession,
    *,
    csv: str,
    lake: str,
    catalog: str | None = None,
    keep_extra: bool = False,
    gate: bool = False,
):
    """Run the full medallion pipeline: ingest, silver, validate and gold."""
    lakehouse = Lakehouse(spark, lake, catalog)
    refinery.run_medallion_pipeline(lakehouse, csv, gate, keep_extra)


@command
def publish_loads(
    spark: SparkSession, *, csv: str, lake: str, output: str | None = None
):
    """Validate each dated delivery; publish those that pass and quarantine the rest."""
    _write_or_show(
        publish_valid_loads(Lakehouse(spark, lake), scan_csv(spark, csv, dated=True)),
        output,
    )


@command
def refresh(spark: SparkSession, *, csv: str, lake: str, output: str | None = None):
    """Rebuild silver and gold from each new valid dated delivery without blocking readers."""
    _write_or_show(refresh_from_deliveries(Lakehouse(spark, lake), csv), output)


@command
def merge_loads(spark: SparkSession, *, csv: str, lake: str, bronze: str | None = None):
    """Upsert pending dated deliveries into gold, building the table first if it is missing."""
    lakehouse = Lakehouse(spark, lake)
    if lakehouse.current_version(GOLD) is None:
        refinery.build_silver(lakehouse, _read_bronze(lakehouse, bronze))
        refinery.build_gold(lakehouse)
    for load_date in merge_into_gold(lakehouse, scan_csv(spark, csv, dated=True)):
        print(f"applied the load of {load_date}")


@command
def sql(
    spark: SparkSession,
    *,
    lake: str,
    statement: str,
    catalog: str | None = None,
    output: str | None = None,
):
    """Run a SQL statement that references the silver and gold tables by name."""
    _write_or_show(Lakehouse(spark, lake, catalog).layer_sql(statement), output)


@command
def train(
    spark: SparkSession,
    *,
    lake: str,
    registry: str,
    runs: str,
    thresholds: Sequence[float] = (0.5,),
    catalog: str | None = None,
):
    """Train on gold, log the runs and register the best model; fail if no run is eligible."""
    model_registry = ModelRegistry.at(spark, registry)
    run_log = RunLog(spark, runs)
    lakehouse = Lakehouse(spark, lake, catalog)
    version = train_and_register(
        lakehouse, model_registry, run_log, thresholds, save_unit=True
    )
    print(
        f"registered version {version}; its runs have session_id {run_log.session_id}"
    )


@command
def lineage(
    spark: SparkSession, *, registry: str, runs: str, output: str | None = None
):
    """Report the training run, dataset and saved pipeline path for each model version."""
    _write_or_show(
        version_lineage(ModelRegistry.at(spark, registry), RunLog(spark, runs)), output
    )


@command
def promote(
    spark: SparkSession, *, registry: str, version: int, stage: Stage = "Production"
):
    """Transition a model version to the given stage."""
    ModelRegistry.at(spark, registry).transition(version, stage)


@command
def score(
    spark: SparkSession,
    *,
    bronze: str,
    registry: str,
    output: str,
    stage: Stage = "Production",
):
    """Score every distinct comment_text in a table."""
    model = ModelRegistry.at(spark, registry).model_read(stage)
    _write_or_show(
        serving.score_comments(scan_published_table(spark, bronze), model), output
    )


@command
def answer(
    spark: SparkSession,
    *,
    requests: str,
    events: str,
    registry: str,
    output: str,
    label_offset: int = 1,
):
    """Serve a table of prediction requests; fail if there is no production model."""
    model = ModelRegistry.at(spark, registry).model_read()
    requests_df = parquet_scan(spark, requests)
    events_df = parquet_scan(spark, events)
    _write_or_show(
        serving.serve_requests(requests_df, events_df, model, label_offset), output
    )


@command
def serve(
    spark: SparkSession,
    *,
    requests: str,
    root: str,
    registry: str,
    replies: str,
    label_offset: int = 1,
):
    """Answer new requests from the store that feature-store keeps; needs a production version."""
    model = ModelRegistry.at(spark, registry).model_read()
    store = OnlineFeatureStore(spark, root)
    if not store.store.changes.batch_ids():
        raise TonegaugeError(f"there is no online store in {root}")
    serving.serve_from_store(
        parquet_scan(spark, requests), store, model, replies, label_offset
    )


@command
def publish(spark: SparkSession, *, requests: str, log: str):
    """Publish the comments in a requests table as JSON events."""
    open_log(spark, log).publish(
        request_events(parquet_scan(spark, requests)), order="request_id"
    )


@command
def lookup(spark: SparkSession, *, requests: str, root: str, output: str | None = None):
    """Look up each request's text in the store that feature-store keeps."""
    _write_or_show(
        OnlineFeatureStore(spark, root).lookup(parquet_scan(spark, requests)), output
    )


@command
def export_store(spark: SparkSession, *, events: str, output: str):
    """Rebuild the online store from event history as key and field-map records."""
    _write_or_show(feature_records(parquet_scan(spark, events)), output)


@command
def release(
    spark: SparkSession,
    *,
    name: str,
    lake: str,
    registry: str,
    log: str,
    bronze: str | None = None,
):
    """Build tables, train, register and promote once per release name, then score the event log."""
    lakehouse = Lakehouse(spark, lake)
    model_registry = ModelRegistry.at(spark, registry)
    release_and_score(
        lakehouse,
        _read_bronze(lakehouse, bronze),
        model_registry,
        open_log(spark, log),
        name,
    )


@command
def query(spark: SparkSession, *, name: str, data: str, output: str | None = None):
    """Run a predefined query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise TonegaugeError(
            f"no query is named {name!r}; there are {', '.join(sorted(queries))}"
        )
    _write_or_show(queries[name](spark, data), output)


@command
def replay(spark: SparkSession, *, log: str, root: str, every: str | None = None):
    """Stream: replay the log from the earliest offset into the typed event table ROOT/table."""
    _run(EventReplay(spark, root), every, open_log(spark, log).stream_from_earliest())


@command
def feature_store(
    spark: SparkSession,
    *,
    log: str,
    root: str,
    start: StartingOffsets = "earliest",
    strict: bool = False,
    every: str | None = None,
):
    """Stream: maintain the latest features for each comment ID."""
    job = OnlineFeatureStore(
        spark, root, strict, open_log(spark, log).is_totally_ordered
    )
    _run(job, every, _read_record_stream(spark, log, start, root))


@command
def live_scores(
    spark: SparkSession,
    *,
    log: str,
    registry: str,
    root: str,
    start: StartingOffsets = "earliest",
    follow: bool = False,
    strict: bool = False,
    every: str | None = None,
):
    """Stream: classify every comment in the event log with the production model."""
    job = LiveScorer(spark, root, ModelRegistry.at(spark, registry), follow, strict)
    _run(job, every, _read_record_stream(spark, log, start, root))


@command
def feature_history(
    spark: SparkSession, *, events: str, root: str, every: str | None = None
):
    """Stream: append the online features of every event."""
    _run(
        FeatureHistory(spark, root),
        every,
        stream_parquet(spark, events, COMMENT_EVENTS),
    )


@command
def dedup_events(
    spark: SparkSession, *, events: str, root: str, every: str | None = None
):
    """Stream: deduplicate events, appending the first occurrence of each."""
    ordered_events_df = stream_parquet(
        spark, events, COMMENT_EVENTS, split_backlog=False
    )
    _run(EventDeduplicator(spark, root), every, ordered_events_df)


@command
def toxicity_windows(
    spark: SparkSession,
    *,
    events: str,
    registry: str,
    root: str,
    every: str | None = None,
):
    """Stream: track the fraction of flagged comments per sliding window."""
    job = ToxicityWindows(spark, root, ModelRegistry.at(spark, registry).model_read())
    _run(job, every, stream_parquet(spark, events, COMMENT_EVENTS))


@command
def repeat_offenders(
    spark: SparkSession,
    *,
    events: str,
    registry: str,
    root: str,
    every: str | None = None,
):
    """Stream: alert on three consecutive flagged comments from the same user."""
    job = RepeatOffenderAlerts(
        spark, root, ModelRegistry.at(spark, registry).model_read()
    )
    _run(job, every, stream_parquet(spark, events, COMMENT_EVENTS, split_backlog=False))


@command
def sessions(spark: SparkSession, *, events: str, root: str, every: str | None = None):
    """Stream: sessionize events by user."""
    _run(
        UserSessions(spark, root), every, stream_parquet(spark, events, COMMENT_EVENTS)
    )


@command
def await_features(
    spark: SparkSession,
    *,
    requests: str,
    events: str,
    root: str,
    every: str | None = None,
):
    """Stream: join requests to their features, timing out unmatched requests."""
    requests_df = stream_parquet(spark, requests, API_REQUESTS)
    _run(
        FeatureWaiter(spark, root),
        every,
        requests_df,
        stream_parquet(spark, events, COMMENT_EVENTS),
    )


@command
def service_metrics(
    spark: SparkSession, *, requests: str, root: str, every: str | None = None
):
    """Stream: aggregate request counts and latency totals per scrape interval."""
    _run(
        ServiceMetrics(spark, root),
        every,
        stream_parquet(spark, requests, API_REQUESTS),
    )


@command
def append_bronze(
    spark: SparkSession, *, csv: str, root: str, every: str | None = None
):
    """Stream: append dated deliveries with any schema to a single bronze table."""
    _run(BronzeAppender(spark, root), every, stream_csv_files(spark, csv))


@command
def append_silver(
    spark: SparkSession, *, csv: str, root: str, every: str | None = None
):
    """Stream: append previously unseen texts from dated deliveries to a silver table."""
    _run(SilverAppender(spark, root), every, stream_csv_files(spark, csv))


@command
def update_model(
    spark: SparkSession, *, csv: str, registry: str, root: str, every: str | None = None
):
    """Stream: refit the model weights on dated deliveries using the production vocabulary."""
    job = ModelUpdater(spark, root, ModelRegistry.at(spark, registry).model_read())
    _run(job, every, stream_csv_files(spark, csv))


@command
def retrain(
    spark: SparkSession,
    *,
    csv: str,
    bronze: str,
    registry: str,
    root: str,
    every: str | None = None,
):
    """Stream: retrain after each dated delivery and promote models that outperform production."""
    job = Retrainer(spark, root, ModelRegistry.at(spark, registry))
    job.seed(rated_corpus(scan_published_table(spark, bronze)))
    _run(job, every, stream_csv_files(spark, csv))


def _read_bronze(lakehouse: Lakehouse, path: str | None) -> DataFrame:
    return (
        scan_published_table(lakehouse.spark, path) if path else lakehouse.bronze_scan()
    )


def _read_record_stream(
    spark: SparkSession, location: str, start: StartingOffsets, root: str
) -> DataFrame:
    log = open_log(spark, location)
    return (
        log.stream_from_latest(root)
        if start == "latest"
        else log.stream_from_earliest()
    )


def _run(job: StreamJob, every: str | None, *streams: DataFrame) -> None:
    if every:
        job.start(*streams, every=every).awaitTermination()
    else:
        job.catch_up(*streams)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)
