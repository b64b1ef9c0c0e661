"""Tests for queries on empty or minimal input tables."""

import pytest

from tests.awkward_data import write_tables
from tests.helpers import run_concurrently, collect_sorted_rows
from tonegauge.queries import all_queries

REGISTRY_TABLES = ("model_versions", "model_terms", "stage_changes")
# Reports that return a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "validate_silver": 9,
    "validate_bronze": 17,
    "layer_row_reconciliation": 5,
    "gold_summary_statistics": 6,
    "feature_score_correlations": 28,
    "label_balance": 6,
    "dataset_fingerprint": 1,
    "keyword_flag_evaluation": 1,
    "label_threshold_sweep": 3,
    "train_and_register_model": 6,
    "smoothing_grid_search": 5,
    "learning_curve": 4,
    "registered_models_backtest": 5,
    "recall_by_subtype": 6,
    "latency_histogram": 15,
    "wait_limit_tradeoff": 6,
}


@pytest.fixture(scope="module")
def rows_without_data(request, spark, awkward, tmp_path_factory):
    tables = {name: awkward[name] for name in REGISTRY_TABLES}
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), tables)
    return run_concurrently(
        request, lambda name: all_queries()[name](spark, data_dir).collect()
    )


@pytest.fixture(scope="module")
def nothing_toxic_or_staged(spark, awkward, tmp_path_factory):
    non_toxic_rows = [row for row in awkward["raw_comments"] if row[2] == 0]
    tables = {**awkward, "raw_comments": non_toxic_rows, "stage_changes": []}
    return write_tables(tmp_path_factory.mktemp("harmless"), tables)


@pytest.mark.parametrize("name", all_queries())
def test_empty_tables(awkward, rows_without_data, name):
    expected = EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name == "incremental_model_update":
        expected = sum(version == 3 for version, *_ in awkward["model_terms"])
    assert len(rows_without_data[name].result()) == expected


@pytest.mark.parametrize(
    "name",
    [
        "naive_bayes_fit",
        "self_training_on_events",
        "feature_logistic_regression",
        "logistic_text_classifier",
        "batch_score_comments",
        "promote_model_version",
        "shadow_model_comparison",
        "stream_score_comments",
    ],
)
def test_query_without_model_returns_no_rows(spark, nothing_toxic_or_staged, name):
    assert all_queries()[name](spark, nothing_toxic_or_staged).collect() == []


def test_run_without_model_reports_sizes_but_no_metrics(spark, nothing_toxic_or_staged):
    for run in collect_sorted_rows(
        all_queries()["label_threshold_sweep"](spark, nothing_toxic_or_staged)
    ):
        assert run[1] > run[2] > 0 and run[3:] == (None,) * 5 + (False,)


def test_events_before_any_promotion_have_no_score(spark, nothing_toxic_or_staged):
    scores = all_queries()["point_in_time_scoring"](spark, nothing_toxic_or_staged)
    assert collect_sorted_rows(scores.drop("seq").distinct()) == [(None, None, None)]
