"""Tests for the scans, shuffles and repeated expressions in physical plans."""

import re

import pytest

from tests.helpers import data_dir, get_physical_plan, recorded_work
from tonegauge.operators.events import decode_records, rejected_records
from tonegauge.operators.joins import BROADCAST_SETTING
from tonegauge.operators.layers import gold_features, silver_comments
from tonegauge.operators.scoring import predict
from tonegauge.operators.tfidf import tokenize_documents, term_counts
from tonegauge.plans.trials import prepare_documents
from tonegauge.queries import common, evaluation, service, training
from tonegauge.schemas import SCORES


@pytest.fixture
def folder(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return data_dir("sf0.001")


def test_silver_and_gold_push_down_filters_and_shuffle_once(spark, folder):
    plan = get_physical_plan(
        gold_features(silver_comments(common.bronze(spark, folder)))
    )
    assert all(f"GreaterThanOrEqual({score},0.0)" in plan for score in SCORES)
    assert "annotator_count" not in plan
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_scoring_tokenizes_once_and_does_not_shuffle_by_term(spark, folder):
    model = common.load_production_model(spark, folder)
    plan = get_physical_plan(
        predict(common.events(spark, folder), model, "message", "seq")
    )
    assert plan.count("regexp_extract_all") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, \d+\)", plan) == ["seq"]
    assert f"EqualTo(model_version,{model.version})" in plan


def test_scoring_tokenizes_once_when_vocabulary_exceeds_broadcast_limit(
    spark, configure, folder
):
    configure({BROADCAST_SETTING: "50000"})
    model = common.load_production_model(spark, folder)
    plan = get_physical_plan(
        predict(common.events(spark, folder), model, "message", "seq")
    )
    assert plan.count("regexp_extract_all") == 1 and "SortMergeJoin" in plan


def test_term_counts_tokenize_once(spark, folder):
    documents_df = tokenize_documents(common.events(spark, folder), "message", "seq")
    assert get_physical_plan(term_counts(documents_df)).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query", [training.stratified_split, evaluation.ranking_metrics]
)
def test_sliced_window_scans_and_aggregates_input_once(spark, folder, query):
    result_df = query(spark, folder)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_prepare_documents_shuffles_texts_only_for_deduplication(spark):
    corpus_df = common.corpus(spark, data_dir("sf0.1"))
    with recorded_work(spark) as metrics:
        n_documents = prepare_documents(corpus_df, [0.3, 0.5]).count()
    assert sum(n_rows > n_documents / 2 for n_rows in metrics.shuffled_rows) == 1


def test_payload_is_parsed_once(spark, folder):
    rejected_df = rejected_records(
        decode_records(common.event_log(spark, folder).read())
    )
    assert get_physical_plan(rejected_df).count("from_json") == 1


@pytest.mark.parametrize(
    "query, unread",
    [
        (service.latency_histogram, "message"),
        (service.request_health_hourly, "message"),
        (service.wait_limit_tradeoff, "user_id"),
        (evaluation.roc_curve, "score_id"),
    ],
)
def test_scans_prune_unused_columns(spark, folder, query, unread):
    assert unread not in get_physical_plan(query(spark, folder))
