"""Tests for batch tables, the event log, the model registry and the shared checkpoint directory."""

import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    recorded_work,
    collect_sorted_rows,
    write_rows,
)
from tonegauge.errors import ModelNotFound, TonegaugeError
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.session import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_dir,
    get_shared_dir,
)
from tonegauge.sources.batch_tables import BatchTable, DeduplicatedTable, KeyedTable
from tonegauge.sources.event_log import FolderLog, KafkaLog, to_log_records, open_log
from tonegauge.sources.registry import ARCHIVED, PRODUCTION, STAGING, ModelRegistry

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.write(0, create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    table.write(0, create_df(spark, [("replayed", 1)], KEY_VALUE_SCHEMA))
    write_rows(
        tmp_path / "batch_id=1" / "left-by-a-crash.parquet",
        [("half", 1)],
        KEY_VALUE_SCHEMA,
    )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(2, create_df(spark, [], KEY_VALUE_SCHEMA))
    assert table.batch_ids() == [0, 2]
    table.write(1, create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_keyed_table_matches_reference_dict_across_compactions_and_replays(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fan_in=2)
    snapshots = [{}]
    for batch_id in range(8):
        upserts = {f"k{batch_id % 5}": batch_id, f"only in {batch_id}": batch_id}
        deletes = {f"k{(batch_id + 3) % 5}": 0}
        for _ in range(2):
            table.upsert(
                batch_id,
                *(
                    create_df(spark, rows.items(), KEY_VALUE_SCHEMA)
                    for rows in (upserts, deletes)
                ),
            )
        snapshots.append(
            {k: v for k, v in (snapshots[-1] | upserts).items() if k not in deletes}
        )
        assert dict(collect_sorted_rows(table.read())) == snapshots[-1]
    assert dict(collect_sorted_rows(table.read(before=7))) == snapshots[7]

    def get_input_dirs(df):
        return {
            str(Path(file.removeprefix("file://")).parent) for file in df.inputFiles()
        }

    assert get_input_dirs(table.read()) == {f"{tmp_path}/level=3/batch_id=7"}
    required_dirs = get_input_dirs(table.read(before=7)) | set(
        map(str, tmp_path.glob("*/batch_id=7"))
    )
    assert (
        set(table.superseded_folders())
        == set(map(str, tmp_path.glob("*/*"))) - required_dirs
    )

    compacted_df = spark.read.parquet(f"{tmp_path}/level=1/batch_id=5")
    assert compacted_df.filter("key = 'only in 0'").isEmpty()


def test_precedence_overrides_write_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], [F.col("value")], fan_in=2
    )
    for batch_id, value in enumerate([5, None, 3]):
        table.upsert(batch_id, create_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == [("a", 5)]


def test_keyed_table_reads_do_not_shuffle_large_batch(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], [F.col("value")]
    )
    table.upsert(0, spark.range(20_000).selectExpr("string(id) AS key", "id AS value"))
    table.upsert(1, create_df(spark, [("7", 99), ("500", 1)], KEY_VALUE_SCHEMA))
    with recorded_work(spark) as metrics:
        lookup_keys_df = create_df(spark, [("7",), ("500",), ("none",)], "key string")
        assert collect_sorted_rows(table.read(among=lookup_keys_df)) == [
            ("500", 500),
            ("7", 99),
        ]
        assert table.read().count() == 20_000
    assert 0 < sum(metrics.shuffled_rows) < 100


def test_appending_small_batch_does_not_shuffle_stored_hashes(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = DeduplicatedTable(spark, str(tmp_path), "id bigint")
    hash_col = F.unhex(F.md5(F.col("id").cast("string")))
    table.append(0, spark.range(20_000).withColumn("hash", hash_col))
    with recorded_work(spark) as metrics:
        table.append(1, spark.range(19_998, 20_003).withColumn("hash", hash_col))
    assert table.read().count() == 20_003 and sum(metrics.shuffled_rows) < 100


def test_publish_appends_after_last_log_offset(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    for batch in ([("second", 9), ("first", 2)], [("third", 1)]):
        log.publish(create_df(spark, batch, "payload string, n bigint"), order="n")
    assert collect_sorted_rows(log.read().drop("arrived_at")) == [
        (1, "first"),
        (2, "second"),
        (3, "third"),
    ]


def test_kafka_messages_are_converted_to_log_records(spark):
    assert open_log(spark, "kafka://a:1,b:2/talk") == KafkaLog(spark, "a:1,b:2", "talk")
    messages = [
        (0, 5, at(0), "é".encode()),
        (1, 5, at(1), None),
        (0, 6, at(2), b"later"),
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records = collect_sorted_rows(to_log_records(create_df(spark, messages, schema)))
    assert [record[1:] for record in records] == [
        (at(0), "é"),
        (at(1), None),
        (at(2), "later"),
    ]
    assert (
        open_log(spark, "kafka://a:1").stream_options("latest")["maxOffsetsPerTrigger"]
        > 0
    )


@pytest.fixture
def registry(spark, tmp_path):
    registry = ModelRegistry.at(spark, str(tmp_path / "models"))
    schema = "term string, idf double, log_theta_0 double, log_theta_1 double"
    for name in ("one", "two"):
        terms_df = create_df(spark, [(name, 1.0, -1.0, -2.0)], schema)
        registry.model_write(
            NaiveBayesModel(terms_df, math.log(0.6), math.log(0.4)), 0.5, name
        )
    return registry


def test_new_model_version_has_signature_and_no_stage(registry):
    assert registry.find(PRODUCTION) is None and registry.find(STAGING) is None
    assert_rows_equal(registry.load(2).terms, [("two", 1.0, -1.0, -2.0)])
    assert (
        json.loads(registry.versions().first().signature)["inputs"]
        == "comment_text string"
    )
    with pytest.raises(ModelNotFound, match="Production"):
        registry.model_read()
    with pytest.raises(ModelNotFound, match="version 3"):
        registry.transition(3, PRODUCTION)


def test_model_registration_is_idempotent_per_origin(registry):
    assert registry.model_write(registry.load(2), 0.5, origin="one") == 1
    assert registry.versions().count() == 2


def test_archiving_falls_back_to_older_production_version(registry, tmp_path):
    registry.transition(2, PRODUCTION)
    registry.transition(1, PRODUCTION)
    fork = registry.fork_stages(str(tmp_path / "fork"))
    fork.transition(2, ARCHIVED)
    assert (registry.model_read().version, fork.model_read().version) == (2, 1)
    assert (registry.stage_changes().count(), fork.stage_changes().count()) == (2, 3)


def test_intermediate_results_use_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_SETTING: str(tmp_path)})
    assert materialize(spark.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert str(tmp_path) in new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TonegaugeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
