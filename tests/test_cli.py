"""End-to-end CLI tests, from CSV ingestion to serving responses."""

import pytest

from tests.helpers import assert_matches_sql, create_df
from tonegauge.cli import build_parser, main
from tonegauge.operators.joins import BROADCAST_SETTING
from tonegauge.plans.serving import RESPONSE_SCHEMA
from tonegauge.queries import serving_sql, streams_sql
from tonegauge.schemas import CSV_RECORDS
from tonegauge.sources.batch_tables import BatchTable
from tonegauge.sources.csv_files import unpack_deliveries
from tonegauge.sources.tables import stream_table
from tonegauge.streaming.features import FeatureHistory, OnlineFeatureStore


@pytest.fixture(scope="module")
def csv(spark, awkward, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("deliveries"))
    unpack_deliveries(create_df(spark, awkward["csv_records"], CSV_RECORDS), csv_dir)
    return csv_dir


@pytest.fixture
def run(spark, tmp_path, awkward_dir, csv):
    def run_command(command, *extra_args):
        args = command.format(tmp=tmp_path, data=awkward_dir, csv=csv).split()
        return main([*args, *extra_args])

    return run_command


def test_help_lists_commands():
    assert "feature-store" in build_parser().format_help()


def test_conf_is_applied_and_unknown_query_error_lists_valid_names(
    spark, configure, run, capsys
):
    configure({BROADCAST_SETTING: "1"})
    assert (
        run(f"--conf {BROADCAST_SETTING}=123 query --name nothing --data {{data}}") == 1
    )
    assert spark.conf.get(BROADCAST_SETTING) == "123"
    assert "roc_curve" in capsys.readouterr().err


def test_pipeline_stages_run_from_csv_ingestion_to_scoring(
    spark, run, tmp_path, capsys
):
    assert run("ingest --csv {csv} --lake {tmp}/lake") == 0
    assert run("silver --lake {tmp}/lake") == 0
    assert run("validate --lake {tmp}/lake") == 1
    assert "not_null(comment_text)" in capsys.readouterr().err
    assert run("gold --lake {tmp}/lake") == 0
    max_toxicity_sql = "SELECT max(toxicity) FROM silver.comments"
    assert run("sql --lake {tmp}/lake --statement", max_toxicity_sql) == 0
    assert "1.5" in capsys.readouterr().out

    train_command = "train --lake {tmp}/lake --registry {tmp}/m --runs {tmp}/runs --thresholds 0.3 0.5"
    assert run(train_command) == 0
    assert run("lineage --registry {tmp}/m --runs {tmp}/runs") == 0
    assert "/best_model_registration" in capsys.readouterr().out
    score_command = "score --bronze {tmp}/lake/bronze/comments --registry {tmp}/m --output {tmp}/scores"
    assert run(score_command) == 1
    assert "no model version is in stage 'Production'" in capsys.readouterr().err
    assert run("promote --registry {tmp}/m --version 1") == 0
    assert run(score_command) == 0
    assert spark.read.parquet(f"{tmp_path}/scores").first().model_version == 1


def test_answer_command_requires_production_model(spark, run, tmp_path, awkward_dir):
    input_args = (
        "--requests {data}/api_requests.parquet --events {data}/comment_events.parquet"
    )
    assert (
        run(f"answer {input_args} --output {{tmp}}/answers --registry {{tmp}}/none")
        == 1
    )
    assert run(f"answer {input_args} --output {{tmp}}/answers --registry {{data}}") == 0
    responses_df = spark.read.parquet(f"{tmp_path}/answers")
    assert_matches_sql(responses_df, awkward_dir, serving_sql.REQUEST_RESPONSES)


def test_feature_store_is_written_to_specified_root(spark, run, tmp_path, awkward_dir):
    assert (
        run("feature-store --log {data}/topic_records.parquet --root {tmp}/store") == 0
    )
    features_df = OnlineFeatureStore(spark, f"{tmp_path}/store").result()
    assert_matches_sql(features_df, awkward_dir, streams_sql.LATEST_FEATURES)


def test_serve_reads_online_feature_store_and_is_idempotent(
    spark, run, tmp_path, awkward_dir
):
    serve_command = "serve --requests {data}/api_requests.parquet --root {tmp}/store --replies {tmp}/out"
    assert run(f"{serve_command} --registry {{data}}") == 1
    store = OnlineFeatureStore(spark, f"{tmp_path}/store")
    store.catch_up(stream_table(spark, awkward_dir, "comment_events"))
    assert run(f"{serve_command} --registry {{tmp}}/none") == 1
    assert (
        run(f"{serve_command} --registry {{data}}")
        == run(f"{serve_command} --registry {{data}}")
        == 0
    )
    responses_df = BatchTable(spark, f"{tmp_path}/out", RESPONSE_SCHEMA).read()
    assert_matches_sql(responses_df, awkward_dir, serving_sql.STORE_RESPONSES)


def test_published_events_flow_through_chained_streams(spark, run, tmp_path, awkward):
    assert run("publish --requests {data}/api_requests.parquet --log {tmp}/log") == 0
    assert run("replay --log {tmp}/log --root {tmp}/typed") == 0
    assert run("feature-history --events {tmp}/typed/table --root {tmp}/history") == 0
    history_df = FeatureHistory(spark, f"{tmp_path}/history").result()
    assert history_df.count() == len(set(awkward["api_requests"]))


EVENTS = "--events {data}/comment_events.parquet"
REQUESTS = "--requests {data}/api_requests.parquet"
BRONZE = "--bronze {data}/raw_comments.parquet"
LOG = "--log {data}/topic_records.parquet"
MODELS = "--registry {data}"


@pytest.mark.parametrize(
    "words",
    [
        ("inspect-bronze", BRONZE, "--lake"),
        ("publish-loads", "--csv {csv} --lake {tmp}/lake", "--output"),
        ("refresh", "--csv {csv}", "--lake"),
        ("merge-loads", "--csv {csv}", BRONZE, "--lake"),
        ("release", "--name first --registry {tmp}/m", BRONZE, LOG, "--lake"),
        ("export-store", EVENTS, "--output"),
        ("query", "--name label_balance --data {data}", "--output"),
        ("live-scores", LOG, MODELS, "--follow --root"),
        ("dedup-events", EVENTS, "--root"),
        ("toxicity-windows", EVENTS, MODELS, "--root"),
        ("repeat-offenders", EVENTS, MODELS, "--root"),
        ("sessions", EVENTS, "--root"),
        ("await-features", EVENTS, REQUESTS, "--root"),
        ("service-metrics", REQUESTS, "--root"),
        ("append-bronze", "--csv {csv}", "--root"),
        ("append-silver", "--csv {csv}", "--root"),
        ("update-model", "--csv {csv}", MODELS, "--root"),
        ("retrain", "--csv {csv} --registry {tmp}/m", BRONZE, "--root"),
    ],
    ids=lambda args: args[0],
)
def test_remaining_commands_write_to_specified_path(run, tmp_path, words):
    assert run(" ".join(words), str(tmp_path / "out")) == 0
    assert list((tmp_path / "out").rglob("*.parquet"))
