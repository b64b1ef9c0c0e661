"""Streaming jobs fed incrementally, with a restart after each batch and a mid-run failure."""

import uuid
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import NON_TOXIC_WORDS, TOXIC_WORDS, SCHEMAS, format_csv_row
from tests.helpers import (
    assert_matches_sql,
    at,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_rows,
)
from tonegauge.operators.activity import build_session_fragments
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.plans.rehearsal import simulate_retraining
from tonegauge.plans.release import release_and_score
from tonegauge.queries import common, events_sql, streams_sql
from tonegauge.schemas import CSV_RECORDS, SCORES
from tonegauge.sources.csv_files import stream_csv_files, unpack_deliveries
from tonegauge.sources.event_log import FolderLog, KafkaLog
from tonegauge.sources.lakehouse import Lakehouse
from tonegauge.sources.registry import PRODUCTION, ModelRegistry
from tonegauge.sources.tables import BATCH_BYTES_SETTING, stream_parquet
from tonegauge.streaming.base import BatchJob
from tonegauge.streaming.deliveries import BronzeAppender, ModelUpdater, SilverAppender
from tonegauge.streaming.features import (
    EventDeduplicator,
    EventReplay,
    FeatureHistory,
    OnlineFeatureStore,
)
from tonegauge.streaming.requests import FeatureWaiter, ServiceMetrics
from tonegauge.streaming.retraining import (
    Retrainer,
    compute_f1_diff_std_error,
    compute_f1,
)
from tonegauge.streaming.scoring import (
    LiveScorer,
    RepeatOffenderAlerts,
    ToxicityWindows,
)
from tonegauge.streaming.sessions import UserSessions
from tonegauge.streaming.steps import SteppedJob


class StreamInputDir:
    """A streaming source directory that tests write a table's rows to."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.table = table
        self.path = folder / table
        self.is_csv = table in ("csv_records", "review_records")
        self.path.mkdir()

    def deliver(self, rows):
        if self.is_csv:
            records = create_df(
                self.spark, rows, SCHEMAS[self.table].replace("review_no", "record_no")
            )
            unpack_deliveries(records, str(self.path))
        else:
            write_rows(self.path / f"{uuid.uuid4()}.parquet", rows, SCHEMAS[self.table])
        return self.stream()

    def stream(self, split_backlog=True):
        if self.is_csv:
            return stream_csv_files(self.spark, str(self.path))
        return stream_parquet(
            self.spark, str(self.path), SCHEMAS[self.table], split_backlog
        )


def in_order(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def jumbled(rows):
    return [rows[2::3], rows[0::3], rows[1::3]]


def by_load_with_a_repeat(records):
    early_records = [record for record in records if record[1].day <= 4]
    return [
        early_records,
        [record for record in records if record[1].day > 4],
        early_records,
    ]


def inject_failure_after_write(job, *inputs):
    """Fail the job after it writes a batch or step, forcing a replay on restart."""
    method_name = "process_step" if isinstance(job, SteppedJob) else "process"
    process = getattr(job, method_name)

    def process_then_fail(batch, batch_id):
        process(batch, batch_id)
        raise RuntimeError("staged crash")

    setattr(job, method_name, process_then_fail)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        job.catch_up(*inputs)


UNCHECKED_COLUMNS = (
    "arrived_at",
    "idf",
    "mass_0",
    "mass_1",
    "queue",
    "note",
    "unheard_of",
)
BRONZE_WITHOUT_EXTRAS = (
    "SELECT * EXCLUDE (load_date, queue, note, likes), load_date "
    f"FROM ({streams_sql.RECORDS_BY_HEADER})"
)
JOBS = [
    (OnlineFeatureStore, "topic_records", jumbled, streams_sql.LATEST_FEATURES),
    (EventReplay, "topic_records", in_order, streams_sql.DECODED_EVENTS),
    (LiveScorer, "topic_records", jumbled, streams_sql.EVENT_SCORES),
    (FeatureHistory, "comment_events", jumbled, streams_sql.FEATURE_HISTORY),
    (EventDeduplicator, "comment_events", in_order, streams_sql.DEDUPLICATED_EVENTS),
    (ToxicityWindows, "comment_events", jumbled, streams_sql.TOXICITY_WINDOWS),
    (RepeatOffenderAlerts, "comment_events", in_order, streams_sql.OFFENDER_ALERTS),
    (UserSessions, "comment_events", jumbled, streams_sql.USER_SESSIONS),
    (UserSessions, "comment_events", in_order, streams_sql.USER_SESSIONS),
    (ServiceMetrics, "api_requests", jumbled, streams_sql.INTERVAL_METRICS),
    (
        SilverAppender,
        "csv_records",
        by_load_with_a_repeat,
        streams_sql.FIRST_DELIVERED_TEXTS,
    ),
    (ModelUpdater, "csv_records", jumbled, streams_sql.RETRAINED_WEIGHTS),
    (BronzeAppender, "review_records", jumbled, BRONZE_WITHOUT_EXTRAS),
]


@pytest.fixture
def new_job(spark, tmp_path, awkward_dir):
    def create_job(kind):
        registry = ModelRegistry.at(spark, awkward_dir)
        if kind in (ToxicityWindows, RepeatOffenderAlerts, ModelUpdater):
            return kind(spark, str(tmp_path / "job"), registry.model_read())
        return kind(
            spark, str(tmp_path / "job"), *([registry] if kind is LiveScorer else [])
        )

    return create_job


@pytest.mark.parametrize(
    "kind, table, deal, statement",
    JOBS,
    ids=[f"{j[0].__name__}-{j[2].__name__}" for j in JOBS],
)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, tmp_path, awkward, awkward_dir, new_job, kind, table, deal, statement
):
    source = StreamInputDir(spark, tmp_path, table)
    for batch_index, rows in enumerate(deal(awkward[table])):
        stream = source.deliver(rows)
        if batch_index == 1 and issubclass(kind, BatchJob):
            inject_failure_after_write(new_job(kind), stream)
        job = new_job(kind)
        result = job.catch_up(stream)
    assert_matches_sql(result.drop(*UNCHECKED_COLUMNS), awkward_dir, statement)
    if hasattr(job, "rejects"):
        assert_matches_sql(job.rejects.read(), awkward_dir, events_sql.REJECTED_RECORDS)


@pytest.mark.parametrize(
    "kind", [EventDeduplicator, RepeatOffenderAlerts, SilverAppender, ModelUpdater]
)
def test_backlog_is_processed_in_ordered_committed_steps(
    spark, configure, tmp_path, awkward, awkward_dir, new_job, kind
):
    _, table, _, statement = next(case for case in JOBS if case[0] is kind)
    source = StreamInputDir(spark, tmp_path, table)
    for rows in jumbled(awkward[table]):
        source.deliver(rows)
    configure({BATCH_BYTES_SETTING: "6000" if source.is_csv else "14000"})
    inject_failure_after_write(new_job(kind), source.stream(split_backlog=False))
    configure({BATCH_BYTES_SETTING: "1000000"})
    result = new_job(kind).catch_up(source.stream(split_backlog=False))
    assert len(list(tmp_path.glob("job/progress/batch_id=0/step=*"))) == 3
    if kind is SilverAppender:
        # Which rating is kept for a text within a load depends on how its files are split.
        result = result.drop(*SCORES)
        statement = f"SELECT comment_text, first_load_date FROM ({statement})"
    assert_matches_sql(result.drop(*UNCHECKED_COLUMNS), awkward_dir, statement)


def test_csv_stream_preserves_line_breaks_and_added_columns(spark, tmp_path):
    input_dir = tmp_path / "an inbox"
    bronze = BronzeAppender(spark, f"{tmp_path}/b")
    silver = SilverAppender(spark, f"{tmp_path}/s")
    score_header = ",".join(SCORES)
    csv_by_date = {
        "2025-02-03": f'{score_header},comment_text\r\n{"0," * 7}"a\r\nb"\r\n{"0," * 7}"a\nb"\r\n',
        "2025-02-04": f'mood,comment_text,{score_header}\ncalm,"a\r\nb"{",1" * 7}\n',
    }
    for day, content in csv_by_date.items():
        (input_dir / f"load_date={day}").mkdir(parents=True)
        (input_dir / f"load_date={day}" / "load.csv").write_bytes(content.encode())
        bronze_df = bronze.catch_up(stream_csv_files(spark, str(input_dir)))
    expected = [("a\nb", None), ("a\r\nb", None), ("a\r\nb", "calm")]
    assert collect_sorted_rows(bronze_df.select("comment_text", "mood")) == expected
    silver_df = silver.catch_up(stream_csv_files(spark, str(input_dir))).select(
        "comment_text", "toxicity"
    )
    assert collect_sorted_rows(silver_df) == [("a\nb", 0.0), ("a\r\nb", 0.0)]


def test_feature_join_limits_write_amplification_for_out_of_order_files(
    spark, tmp_path, new_job
):
    request_source, event_source = (
        StreamInputDir(spark, tmp_path, name)
        for name in ("api_requests", "comment_events")
    )
    requests = [(n, f"c{n}", "u", "", None, at(n), 5) for n in range(500)]
    events = [(n, f"c{n}", "u", "hi", None, at(n + 1)) for n in range(500)]
    job = new_job(FeatureWaiter)
    for i in range(5):
        job.catch_up(
            request_source.deliver(requests[i::5]),
            event_source.deliver(events[4 - i :: 5]),
        )
    assert collect_sorted_rows(job.result().select("request_id", "event_seq")) == [
        (n, n) for n in range(500)
    ]
    assert job.outcomes.changes.read().count() == 500 + 200


def test_unmatched_request_stays_pending_until_timeout(spark, tmp_path, new_job):
    request_source, event_source = (
        StreamInputDir(spark, tmp_path, name)
        for name in ("api_requests", "comment_events")
    )
    request_source.deliver(
        [(n, f"c{n}", "u", "", None, at(time), 5) for n, time in enumerate([0, 0, 5])]
    )
    job = new_job(FeatureWaiter)

    def ingest_and_get_timeouts(*event):
        job.start(
            request_source.stream(), event_source.deliver([event])
        ).awaitTermination()
        return [row[-1] for row in collect_sorted_rows(job.result())]

    assert ingest_and_get_timeouts(1, "c0", "u", "hi", None, at(1)) == [
        False,
        None,
        None,
    ]
    assert ingest_and_get_timeouts(2, "other", "u", "hi", None, at(11)) == [
        False,
        True,
        None,
    ]
    final_df = job.catch_up(request_source.stream(), event_source.stream())
    assert [row[-1] for row in collect_sorted_rows(final_df)] == [False, True, True]


@pytest.mark.parametrize("turns", ["rrreee", "eeerrr", "erreer"])
def test_feature_join_is_independent_of_stream_interleaving(
    spark, tmp_path, awkward, awkward_dir, new_job, turns
):
    tables = {"r": "api_requests", "e": "comment_events"}
    sources = {
        side: StreamInputDir(spark, tmp_path, table) for side, table in tables.items()
    }
    batches = {side: in_order(awkward[table]) for side, table in tables.items()}
    for batch_index, side in enumerate(turns):
        sources[side].deliver(batches[side].pop())
        inputs = [source.stream() for source in sources.values()]
        if batch_index == 3:
            inject_failure_after_write(new_job(FeatureWaiter), *inputs)
        elif batch_index in (2, 5):
            result = new_job(FeatureWaiter).catch_up(*inputs)
    assert_matches_sql(result, awkward_dir, streams_sql.AWAITED_FEATURES)


def test_streak_spanning_batches_alerts_once(spark, tmp_path, new_job):
    source = StreamInputDir(spark, tmp_path, "comment_events")
    job = new_job(RepeatOffenderAlerts)
    messages = {"x": " ".join(TOXIC_WORDS), ".": " ".join(NON_TOXIC_WORDS)}
    seqs = iter(range(100))
    for batch in ("x", "x", "xx", "x.x", ".", "xx", "x"):
        events = [
            (next(seqs), "id", "author", messages[symbol], None, at(0))
            for symbol in batch
        ]
        alerts = job.catch_up(source.deliver(events))
    assert collect_sorted_rows(alerts.select("first_seq", "alert_seq")) == [
        (0, 2),
        (8, 10),
    ]

    users = ["author", "new", "new", "new"]
    late_events = [
        (-n, "id", user, messages["x"], None, at(0)) for n, user in enumerate(users, 1)
    ]
    alerts = job.catch_up(source.deliver(late_events))
    assert collect_sorted_rows(job.out_of_order.read()) == [(-1, "author")]
    assert collect_sorted_rows(alerts.select("first_seq", "alert_seq")) == [
        (-4, -2),
        (0, 2),
        (8, 10),
    ]


def test_late_event_merges_two_sessions(spark, tmp_path, new_job):
    source = StreamInputDir(spark, tmp_path, "comment_events")
    job = new_job(UserSessions)

    def ingest_and_get_sessions(*seconds):
        events = [
            (second, "id", "author", "hi!", at(second), at(0)) for second in seconds
        ]
        return collect_sorted_rows(
            job.catch_up(source.deliver(events)).select(
                "first_ts", "last_ts", "n_events"
            )
        )

    assert ingest_and_get_sessions(0, 3600) == [
        (at(0), at(0), 1),
        (at(3600), at(3600), 1),
    ]
    assert ingest_and_get_sessions(1800, 5401) == [
        (at(0), at(3600), 3),
        (at(5401), at(5401), 1),
    ]


def test_late_event_does_not_reload_all_sessions(spark, configure, tmp_path, new_job):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    source = StreamInputDir(spark, tmp_path, "comment_events")
    job = new_job(UserSessions)
    day = 86_400
    history = [
        (0, "id", user, "hi", at(n * day + 9000), at(0))
        for user in "ab"
        for n in range(9)
    ]
    job.catch_up(source.deliver(history))
    batch = create_df(spark, [history[0], history[-1]], SCHEMAS["comment_events"])
    merge_candidates = job.sessions_in_reach(build_session_fragments(batch, job.gap))
    expected = [("a", at(9000)), ("b", at(8 * day + 9000))]
    assert (
        collect_sorted_rows(merge_candidates.select("user_id", "first_ts")) == expected
    )
    assert "Or(And(GreaterThanOrEqual(last_ts" in get_physical_plan(merge_candidates)


def record(seq, message="hello"):
    payload = f'{{"id": {seq}, "message": "{message}", "ts": "2025-02-03 00:00:00"}}'
    return seq, at(seq), payload


def test_stream_from_latest_skips_history_but_resumes_after_restart(
    spark, tmp_path, new_job
):
    source = StreamInputDir(spark, tmp_path, "topic_records")
    job = new_job(OnlineFeatureStore)
    log = FolderLog(spark, str(source.path))
    for seq in (1, 2, 3):
        source.deliver([record(seq)])
        store = job.catch_up(log.stream_from_latest(job.root))
    assert collect_sorted_rows(store.select("store_key")) == [
        ("comment:2",),
        ("comment:3",),
    ]


def test_partitioned_log_keeps_latest_record_by_batch_then_offset(
    spark, tmp_path, new_job
):
    source = StreamInputDir(spark, tmp_path, "topic_records")
    writer = OnlineFeatureStore(
        spark, str(tmp_path / "job"), False, KafkaLog.is_totally_ordered
    )
    for batch in ([(9, 8, "first")], [(2, 5, "between"), (7, 3, "last")]):
        records = [
            (seq, at(second), record(1, message)[2]) for seq, second, message in batch
        ]
        writer.catch_up(source.deliver(records))
    requests = create_df(
        spark, [(1, "1"), (2, "unknown")], "request_id bigint, comment_id string"
    )
    result = new_job(OnlineFeatureStore).lookup(requests)
    assert collect_sorted_rows(result) == [
        (1, "1", "last", True),
        (2, "unknown", None, False),
    ]


def test_drops_late_duplicate_even_with_lower_seq(spark, tmp_path, new_job):
    source = StreamInputDir(spark, tmp_path, "comment_events")
    job = new_job(EventDeduplicator)
    for seqs in ([6, 5], [1]):
        deduplicated_df = job.catch_up(
            source.deliver([(seq, "id", None, "hi", None, at(0)) for seq in seqs])
        )
    assert collect_sorted_rows(deduplicated_df.select("seq")) == [(5,)]


def test_strict_mode_fails_on_malformed_record(spark, tmp_path):
    stream = StreamInputDir(spark, tmp_path, "topic_records").deliver(
        [record(1), (2, at(2), "ping")]
    )
    with pytest.raises(
        StreamingQueryException, match="record 2 is not a usable event: malformed"
    ):
        OnlineFeatureStore(spark, str(tmp_path / "job"), strict=True).catch_up(stream)


def test_release_and_score_is_idempotent(spark, tmp_path, awkward, awkward_dir):
    source = StreamInputDir(spark, tmp_path, "topic_records")
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    log = FolderLog(spark, str(source.path))
    registry = ModelRegistry.at(spark, str(tmp_path / "models"))
    for rows in in_order(awkward["topic_records"]):
        source.deliver(rows)
        scores = release_and_score(
            lake, common.bronze(spark, awkward_dir), registry, log, "first"
        )
    assert (registry.versions().count(), registry.stage_changes().count()) == (1, 1)
    assert_matches_sql(
        scores.drop("comment_id"), awkward_dir, streams_sql.FIRST_RELEASE_SCORES
    )


def test_better_model_is_promoted_once_and_loaded_by_running_scorer(spark, tmp_path):
    registry = ModelRegistry.at(spark, str(tmp_path / "models"))
    schema = "term string, idf double, log_theta_0 double, log_theta_1 double"
    baseline_model = NaiveBayesModel(
        create_df(spark, [("hello", 1.0, -1.0, -1.0)], schema), -0.1, -2.3
    )
    registry.transition(registry.model_write(baseline_model, 0.5), PRODUCTION)

    def make_csv_records(day):
        texts = ["nice day", "zorp you"]
        ratings = [(i, f"{texts[i % 2]} {i}", i % 2, *[0] * 7) for i in range(120)]
        return [
            (i, date(2025, 2, day), format_csv_row(fields))
            for i, fields in enumerate(ratings)
        ]

    def create_retrainer():
        return Retrainer(spark, str(tmp_path / "retrainer"), registry)

    log_source, csv_source = (
        StreamInputDir(spark, tmp_path, table)
        for table in ("topic_records", "csv_records")
    )
    scorer = LiveScorer(spark, str(tmp_path / "scorer"), registry, follow=True)
    scoring_query = scorer.start(
        log_source.deliver([record(1, "zorp")]), every="100 milliseconds"
    )
    try:
        scoring_query.processAllAvailable()
        inject_failure_after_write(
            create_retrainer(), csv_source.deliver(make_csv_records(3))
        )
        decisions = create_retrainer().catch_up(csv_source.deliver(make_csv_records(4)))
        create_df(spark, [record(2, "zorp")], SCHEMAS[log_source.table]).write.parquet(
            str(log_source.path), "append"
        )
        # The first call may return after a trigger that listed files before the new one existed.
        scoring_query.processAllAvailable()
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()

    outcomes = decisions.select(
        "candidate_version", "candidate_f1", "incumbent_f1", "promoted"
    )
    assert collect_sorted_rows(outcomes) == [(2, 1.0, 0.0, True), (3, 1.0, 1.0, False)]
    predictions = scorer.result().select("seq", "model_version", "prediction")
    assert collect_sorted_rows(predictions) == [(1, 1, 0), (2, 2, 1)]
    stages = collect_sorted_rows(registry.stage_changes().drop("changed_at"))
    assert stages == [(1, 1, "Production"), (2, 2, "Production"), (3, 1, "Archived")]


def test_simulated_retraining_from_empty_registry_decides_once_per_load(
    spark, tmp_path
):
    insults = {3: "zorp", 4: "zorp", 5: "blarg", 6: "blarg"}
    ratings = [
        (
            day,
            (
                i,
                f"{insult if i % 3 == 0 else 'nice'} {day} {i}",
                int(i % 3 == 0),
                *[0] * 7,
            ),
        )
        for day, insult in insults.items()
        for i in range(240)
    ]
    records = [
        (n, date(2025, 2, day), format_csv_row(fields))
        for n, (day, fields) in enumerate(ratings)
    ]
    events = [(day, at(day * 86_400), record(day, "blarg")[2]) for day in range(4)]
    periods = simulate_retraining(
        create_df(spark, [], "comment_text string, toxicity double"),
        create_df(spark, records, CSV_RECORDS),
        create_df(spark, events, SCHEMAS["topic_records"]),
        ModelRegistry.at(spark, str(tmp_path / "vacant")),
        str(tmp_path / "rehearsal"),
    )
    decision_cols = ("period", "candidate_version", "promoted")
    assert collect_sorted_rows(
        periods.select(*decision_cols, "serving_version", "n_scored", "n_flagged")
    ) == [
        (0, 1, True, 1, 1, 0),
        (1, 2, False, 1, 1, 0),
        (2, 3, True, 1, 1, 0),
        (3, 4, False, 3, 1, 1),
    ]


def test_f1_diff_std_error_matches_bootstrap():
    outcomes = [
        dict(zip(("label", "new", "old"), bits)) for bits in product((0, 1), repeat=3)
    ]
    counts = np.array([500, 30, 25, 40, 45, 15, 20, 125])

    def build_contingency_table(cell_counts):
        return [{**outcome, "count": n} for outcome, n in zip(outcomes, cell_counts)]

    resamples = map(
        build_contingency_table,
        np.random.default_rng(0).multinomial(800, counts / 800, 2_000),
    )
    bootstrap_std = np.std(
        [compute_f1(sample, "new") - compute_f1(sample, "old") for sample in resamples]
    )
    assert compute_f1_diff_std_error(
        build_contingency_table(counts), "new", "old"
    ) == pytest.approx(bootstrap_std, rel=0.1)
