"""Tests for CSV ingestion, the medallion layers and their data quality checks."""

import gzip
import logging
import math
import shutil
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_data import format_csv_row
from tests.helpers import assert_rows_equal, at, create_df, collect_sorted_rows
from tonegauge.errors import TonegaugeError, ValidationError
from tonegauge.operators import layers, profiling, quality
from tonegauge.plans import refinery
from tonegauge.plans.deliveries import (
    FAILED_LOADS,
    LOAD_FEATURES,
    LOAD_REPORTS,
    IncrementalGold,
    merge_into_gold,
    publish_valid_loads,
    refresh_from_deliveries,
)
from tonegauge.plans.training import load_training_data
from tonegauge.schemas import CSV_RECORDS, RAW_COMMENTS, SCORES
from tonegauge.sources.batch_tables import KeyedTable
from tonegauge.sources.csv_files import NULL_MARKERS, scan_csv, unpack_deliveries
from tonegauge.sources.lakehouse import (
    BRONZE,
    GOLD,
    SILVER,
    Lakehouse,
    scan_published_table,
)

HEADER = ",".join(["row_id", "comment_text", *SCORES, "annotator_count"])
CSV_ALPHABET = "ab ,\"\\\r\n\t#'é😀\x00\ufeff"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 2, day) for day in (3, 4, 5))


def rating(text, toxicity=0.0, threat=0.0):
    return 1, text, toxicity, 0.0, 0.0, 0.0, 0.0, 0.0, threat, 4


def create_raw_comments_df(spark, *loads):
    rows = [(*rating(text, toxicity), load_date) for load_date, text, toxicity in loads]
    return create_df(spark, rows, f"{RAW_COMMENTS}, load_date date")


def write_csv(path, *lines, line_end="\n"):
    path.write_bytes(line_end.join(lines).encode())
    return str(path)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "a lake"))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(CSV_ALPHABET, max_size=8), min_size=40, max_size=80))
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    texts += ["none", " NA", "x" * 50_000, *NULL_MARKERS]
    lines = [
        (i, MONDAY, format_csv_row(rating(text)[: 2 + i % 9]))
        for i, text in enumerate(texts)
    ]
    csv_dir = tmp_path_factory.mktemp("csv")
    unpack_deliveries(
        create_df(spark, lines, CSV_RECORDS), str(csv_dir), file_bytes=20_000
    )
    assert len(list(csv_dir.glob("*/*/*.txt"))) > 1
    expected = [(None if text in NULL_MARKERS else text,) for text in texts]
    assert_rows_equal(scan_csv(spark, str(csv_dir)).select("comment_text"), expected)


def test_scan_csv_parses_invalid_numbers_as_null(spark, tmp_path):
    path = write_csv(
        tmp_path / "numbers.csv",
        HEADER,
        '9007199254740993,a,1e-1,"0.5", .5 ,1d,0x1p3,infinity,NAN,4.0',
        "1.5,b,+1,-2.,pending",
    )
    assert collect_sorted_rows(scan_csv(spark, path)) == [
        (None, "b", 1.0, -2.0, None, None, None, None, None, None),
        (9007199254740993, "a", 0.1, 0.5, 0.5, None, None, None, None, 4),
    ]


def test_scan_csv_detects_header_and_line_ending_per_file(spark, tmp_path):
    header = "\ufefftoxicity,site.name,Comment_Text"
    lines = (header, '0.5,news,"a\r\nb"', 'NA,,"a\nb"', "1,x,plain")
    write_csv(tmp_path / "windows [1] 100%.csv", *lines, line_end="\r\n")
    write_csv(tmp_path / "unix.csv", "comment_text,toxicity", '"c\r\nd",0.25')
    write_csv(tmp_path / "empty.csv")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"comment_text\npacked\n"))
    df = scan_csv(spark, str(tmp_path), keep_extra=True)
    assert collect_sorted_rows(
        df.select("comment_text", "toxicity", "`site.name`")
    ) == [
        ("a\nb", None, None),
        ("a\r\nb", 0.5, "news"),
        ("c\r\nd", 0.25, None),
        ("packed", None, None),
        ("plain", 1.0, "x"),
    ]
    assert ",".join(scan_csv(spark, str(tmp_path)).columns) == HEADER


def test_scan_csv_rejects_missing_text_column_or_load_date(spark, tmp_path):
    with pytest.raises(TonegaugeError, match="lacks comment_text"):
        scan_csv(
            spark, write_csv(tmp_path / "headless.csv", format_csv_row(rating("hello")))
        )
    with pytest.raises(TonegaugeError, match="load_date=YYYY-MM-DD"):
        scan_csv(spark, write_csv(tmp_path / "loose.csv", HEADER), dated=True)


def test_silver_deduplicates_by_exact_text_keeping_most_toxic_valid_rating(spark):
    bronze_rows = [
        rating("twice", 0.2, threat=0.9),
        rating("twice", 0.8),
        rating("twice", 0.9, threat=-1.0),
        *(rating("bad", value) for value in (None, math.nan, -0.01)),
        *(rating(text, 1.5) for text in ("a", "A", "a ", "", None, None)),
    ]
    silver_df = layers.silver_comments(create_df(spark, bronze_rows, RAW_COMMENTS))
    expected = [
        ("twice", 0.8, 0.0),
        *((text, 1.5, 0.0) for text in ("a", "A", "a ", "", None)),
    ]
    assert_rows_equal(silver_df.select("comment_text", "toxicity", "threat"), expected)


def test_expect_unique_counts_all_duplicate_rows_as_unexpected(spark):
    df = create_df(spark, [("a",), ("a",), ("b",), (None,), (None,)], "x string")
    report = quality.validate_suite(df, [quality.expect_unique("x")])
    assert collect_sorted_rows(report) == [("unique", "x", False, 5, 2, False)]


@pytest.mark.parametrize(
    "missing, failed",
    [
        ("toxicity", []),
        ("threat", ["column_exists"]),
        ("comment_text", ["column_exists", "not_null", "unique"]),
    ],
)
def test_missing_column_fails_its_expectations(spark, missing, failed):
    silver_df = create_df(spark, [rating("fine")], RAW_COMMENTS).drop(missing)
    report = collect_sorted_rows(
        quality.validate_suite(silver_df, quality.SILVER_SUITE)
    )
    assert [
        expectation for expectation, _, success, *_ in report if not success
    ] == failed
    assert [row[-1] for row in report] == [not failed] * 9


def test_medallion_pipeline_is_idempotent(lake, tmp_path, caplog):
    path = write_csv(
        tmp_path / "load.csv", HEADER, *[format_csv_row(rating("Hi THERE!"))] * 2
    )
    with caplog.at_level(logging.INFO, "tonegauge"):
        refinery.run_medallion_pipeline(lake, path)
    gold_df = refinery.run_medallion_pipeline(lake, path)

    assert "Hi THERE!" in caplog.text
    assert gold_df.first().feature_timestamp is not None
    features_df = gold_df.drop("comment_id", "feature_timestamp")
    assert_rows_equal(features_df, [("Hi THERE!", 9, 2, 6 / 9, 1, 0.0, True)])
    assert (lake.bronze_scan().count(), lake.table_scan(SILVER).count()) == (2, 1)
    assert lake.validation_history("silver").count() == 18


def test_failed_validation_blocks_gold_only_when_quality_gate_is_enabled(
    lake, tmp_path
):
    path = write_csv(tmp_path / "load.csv", HEADER, format_csv_row(rating("NULL")))
    with pytest.raises(ValidationError, match=r"not_null\(comment_text\)"):
        refinery.run_medallion_pipeline(lake, path, gate=True)
    assert lake.validation_history("silver").count() == 9
    assert not (tmp_path / "a lake" / "gold").exists()
    assert collect_sorted_rows(
        refinery.run_medallion_pipeline(lake, path).select("validated")
    ) == [(False,)]


def test_layer_sql_resolves_tables_in_its_own_lakehouse(spark, lake, tmp_path):
    other_lake = Lakehouse(spark, str(tmp_path / "other"))
    for lakehouse, text in ((lake, "mine"), (other_lake, "theirs")):
        refinery.build_silver(lakehouse, create_df(spark, [rating(text)], RAW_COMMENTS))
        refinery.build_gold(lakehouse, as_of=at(0))
    spark.sql(f"DROP TABLE {GOLD}")
    join_sql = (
        f"SELECT comment_text, feature_timestamp FROM {SILVER} NATURAL JOIN {GOLD}"
    )
    assert collect_sorted_rows(lake.layer_sql(join_sql)) == [("mine", at(0))]
    assert collect_sorted_rows(other_lake.layer_sql(join_sql)) == [("theirs", at(0))]


def test_failed_replace_leaves_previous_version_readable(spark, lake):
    silver_df = refinery.build_silver(
        lake, create_df(spark, [rating("old")], RAW_COMMENTS)
    )
    failing_df = silver_df.selectExpr(
        "string(raise_error('staged failure')) AS comment_text", *SCORES
    )
    with pytest.raises(Exception, match="staged failure"):
        lake.table_replace(SILVER, failing_df)
    staged = lake.stage(SILVER, silver_df.replace("old", "new"))
    readers = (
        spark.table,
        lake.table_scan,
        lambda name: lake.layer_sql(f"TABLE {name}"),
    )
    assert [read(SILVER).first().comment_text for read in readers] == ["old"] * 3
    lake.publish(staged)
    assert [read(SILVER).first().comment_text for read in readers] == ["new"] * 3
    assert (
        silver_df.first().comment_text == "old"
        and len(lake.superseded_folders(SILVER)) == 2
    )


def test_failed_ingest_preserves_previous_bronze_load(spark, lake):
    initial_df = lake.bronze_write(create_df(spark, [rating("old")], RAW_COMMENTS))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('staged failure')) AS comment_text"
    )
    with pytest.raises(Exception, match="staged failure"):
        lake.bronze_write(failing_df)
    assert collect_sorted_rows(lake.bronze_scan().select("comment_text")) == [("old",)]
    lake.bronze_write(initial_df.replace("old", "new"))
    assert collect_sorted_rows(lake.bronze_scan().select("comment_text")) == [("new",)]
    assert collect_sorted_rows(initial_df.select("comment_text")) == [("old",)]


def test_scan_by_path_returns_only_published_version(spark, lake, tmp_path):
    df = create_df(spark, [rating("old")], RAW_COMMENTS)
    with pytest.raises(TonegaugeError, match="has not been built"):
        lake.bronze_scan()
    lake.bronze_write(df)
    published_df = lake.bronze_write(df.replace("old", "current"))
    lake.stage(BRONZE, df.replace("old", "unpublished"))
    assert collect_sorted_rows(
        scan_published_table(spark, lake.path(BRONZE))
    ) == collect_sorted_rows(published_df)
    df.coalesce(1).write.parquet(str(tmp_path / "plain"))
    for path in (tmp_path / "plain", *tmp_path.glob("plain/*.parquet")):
        assert collect_sorted_rows(
            scan_published_table(spark, str(path))
        ) == collect_sorted_rows(df)


def test_interrupted_refresh_resumes_and_rejected_refresh_leaves_gold_unchanged(
    spark, lake, tmp_path, monkeypatch
):
    def deliver_and_refresh(load_date, text):
        record_df = create_df(
            spark, [(1, load_date, format_csv_row(rating(text)))], CSV_RECORDS
        )
        unpack_deliveries(record_df, str(tmp_path / "csv"))
        return refresh_from_deliveries(lake, str(tmp_path / "csv"))

    deliver_and_refresh(MONDAY, "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lakehouse, "publish", lambda *_: 1 / 0)
        deliver_and_refresh(TUESDAY, "second")
    assert collect_sorted_rows(spark.table(GOLD).select("comment_text")) == [("first",)]
    refresh_log_df = deliver_and_refresh(WEDNESDAY, "NULL").select(
        "replaced", "visible_load_date"
    )
    assert collect_sorted_rows(refresh_log_df) == [
        (False, TUESDAY),
        (True, MONDAY),
        (True, TUESDAY),
    ]
    assert collect_sorted_rows(spark.table(GOLD).select("comment_text")) == [
        ("second",)
    ]
    with pytest.raises(TonegaugeError, match="came after"):
        deliver_and_refresh(WEDNESDAY, "from a second file")


def test_table_replace_does_not_overwrite_managed_table(spark, lake):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS theirs")
    spark.range(3).write.saveAsTable("theirs.comments")
    with pytest.raises(TonegaugeError, match="no external table"):
        lake.table_replace("theirs.comments", spark.range(1))
    assert spark.table("theirs.comments").count() == 3


def test_rerunning_load_overwrites_only_its_own_partitions(spark, lake):
    def read_texts(name):
        return collect_sorted_rows(
            spark.read.parquet(lake.path(name)).select("load_date", "comment_text")
        )

    initial_df = create_raw_comments_df(
        spark, (MONDAY, "a", 0.0), (TUESDAY, "b", 0.0), (WEDNESDAY, None, 0.0)
    )
    publish_valid_loads(lake, initial_df)
    rerun_df = publish_valid_loads(
        lake, create_raw_comments_df(spark, (TUESDAY, None, 0.0), (WEDNESDAY, "c", 0.0))
    )

    assert collect_sorted_rows(rerun_df) == [
        (TUESDAY, 1, 1, False, 0),
        (WEDNESDAY, 1, 1, True, 1),
    ]
    assert read_texts(LOAD_FEATURES) == [(MONDAY, "a"), (WEDNESDAY, "c")]
    assert read_texts(FAILED_LOADS) == [(TUESDAY, None)]
    assert spark.read.parquet(lake.path(LOAD_REPORTS)).count() == 27


def test_merge_resumes_from_first_unapplied_load(spark, tmp_path):
    corpus_df = create_df(
        spark, [rating("old", 0.9), rating("untouched", 0.1)], RAW_COMMENTS
    )
    loads = [(MONDAY, "old", 0.5), (MONDAY, "new", 0.7)]
    loads += [(TUESDAY, "new", 0.3), (TUESDAY, "old", 0.2)]
    for input_loads, expected_dates in (
        (loads[:2], [MONDAY]),
        (loads, [TUESDAY]),
        (loads, []),
    ):
        gold = IncrementalGold(spark, str(tmp_path))
        gold.start(corpus_df)
        assert gold.apply(create_raw_comments_df(spark, *input_loads)) == expected_dates
    with pytest.raises(TonegaugeError, match="comes after"):
        gold.apply(create_raw_comments_df(spark, (date(2025, 1, 1), "old", 1.0)))
    merged_df = gold.read().select(
        "comment_text", "toxicity", "last_load_date", "change_type"
    )
    assert collect_sorted_rows(merged_df) == [
        ("new", 0.3, TUESDAY, "inserted"),
        ("old", 0.2, TUESDAY, "updated"),
        ("untouched", 0.1, None, "kept"),
    ]


@pytest.fixture
def merged_gold(spark, tmp_path):
    gold = IncrementalGold(spark, str(tmp_path))
    gold.start(create_df(spark, [rating("old")], RAW_COMMENTS))
    return gold


def test_interrupted_load_must_be_retried_before_later_loads(
    spark, merged_gold, monkeypatch
):
    loads = [(MONDAY, "first", 0.5), (TUESDAY, "second", 0.5)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        merged_gold.apply(create_raw_comments_df(spark, loads[0]))
    with pytest.raises(TonegaugeError, match="was interrupted"):
        merged_gold.apply(create_raw_comments_df(spark, loads[1]))
    assert merged_gold.apply(create_raw_comments_df(spark, *loads)) == [MONDAY, TUESDAY]
    assert merged_gold.read().count() == 3


def test_late_or_changed_load_raises_even_after_retention_cleanup(spark, merged_gold):
    merged_gold.table.fan_in = 2
    loads = [(TUESDAY, "a", 0.5), (WEDNESDAY, "b", 0.5)]
    merged_gold.apply(create_raw_comments_df(spark, *loads))
    assert len(superseded := merged_gold.table.superseded_folders()) == 2
    for folder in superseded:
        shutil.rmtree(folder)
    assert merged_gold.apply(create_raw_comments_df(spark, *loads)) == []
    with pytest.raises(TonegaugeError, match="comes after"):
        merged_gold.apply(create_raw_comments_df(spark, (MONDAY, "late", 0.5)))
    with pytest.raises(TonegaugeError, match="has changed"):
        merged_gold.apply(
            create_raw_comments_df(spark, *loads, (TUESDAY, "from a second file", 0.5))
        )


def test_merged_loads_are_visible_to_training_and_sql(spark, lake):
    refinery.build_silver(lake, create_df(spark, [rating("old", 0.9)], RAW_COMMENTS))
    refinery.build_gold(lake)
    assert merge_into_gold(
        lake, create_raw_comments_df(spark, (MONDAY, "new", 0.5))
    ) == [MONDAY]
    assert merge_into_gold(
        lake, create_raw_comments_df(spark, (TUESDAY, "old", 0.1))
    ) == [TUESDAY]
    expected = [("new", 0.5), ("old", 0.1)]
    assert collect_sorted_rows(load_training_data(lake)) == expected
    assert (
        collect_sorted_rows(
            lake.layer_sql(f"SELECT comment_text, toxicity FROM {GOLD}")
        )
        == expected
    )


def test_fingerprint_ignores_order_but_not_row_boundaries(spark):
    def fingerprint(*texts):
        df = create_df(spark, [(text,) for text in texts], "comment_text string")
        assert collect_sorted_rows(profiling.dataset_shape(df)) == [(len(texts), 1)]
        return profiling.dataset_fingerprint(df).first()

    assert fingerprint("ab", "c") == fingerprint("c", "ab") != fingerprint("a", "bc")


def test_constant_score_has_undefined_correlation_regardless_of_partitioning(spark):
    ratings = [
        rating("x" * length, toxicity=0.7, threat=length / 400) for length in range(400)
    ]
    for n_partitions in (3, 7, 11):
        bronze_df = create_df(spark, ratings, RAW_COMMENTS).repartition(n_partitions)
        correlations_df = profiling.feature_correlations(bronze_df).dropna(
            subset="correlation"
        )
        assert_rows_equal(correlations_df, [("comment_length", "threat", 400, 1.0)])
