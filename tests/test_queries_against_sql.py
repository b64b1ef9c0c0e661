"""Compare every query expressible in SQL against its DuckDB reference result."""

from functools import partial

import pytest
from pyspark.sql.types import StructType

from tests.helpers import (
    assert_matches_sql,
    changed_settings,
    data_dir,
    recorded_work,
    run_concurrently,
)
from tonegauge.operators.joins import BROADCAST_SETTING
from tonegauge.queries import (
    evaluation,
    evaluation_sql,
    events,
    events_sql,
    experiments,
    experiments_sql,
    layers,
    layers_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    service,
    service_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

CASES = [
    (layers.silver_to_gold, layers_sql.GOLD_FEATURES),
    (layers.refine_csv_to_gold, layers_sql.DELIVERED_GOLD_FEATURES),
    (events.publish_comment_events, events_sql.PUBLISHED_MEMBERS),
    (layers.ingest_csv_to_bronze, layers_sql.PARSED_DELIVERIES),
    (layers.bronze_to_silver, layers_sql.SILVER_COMMENTS),
    (layers.validate_silver, layers_sql.SILVER_REPORT),
    (layers.validate_bronze, layers_sql.BRONZE_REPORT),
    (layers.bronze_score_rejects, layers_sql.SCORE_REJECTS),
    (layers.gated_load_publish, layers_sql.LOAD_VERDICTS),
    (layers.gold_incremental_merge, layers_sql.MERGED_GOLD),
    (layers.refresh_layers_atomically, layers_sql.VISIBLE_AFTER_REFRESH),
    (layers.layer_sql_toxicity_bands, layers_sql.TOXICITY_BANDS),
    (profiles.layer_row_reconciliation, profiles_sql.LAYER_ROW_COUNTS),
    (profiles.duplicate_label_conflicts, profiles_sql.LABEL_CONFLICTS),
    (profiles.gold_summary_statistics, profiles_sql.SUMMARY_STATISTICS),
    (profiles.feature_score_correlations, profiles_sql.FEATURE_CORRELATIONS),
    (profiles.label_balance, profiles_sql.LABEL_BALANCE),
    (profiles.dataset_fingerprint, profiles_sql.DATASET_FINGERPRINT),
    (profiles.keyword_flag_evaluation, profiles_sql.KEYWORD_FLAG_QUALITY),
    (profiles.top_toxic_terms, profiles_sql.TOP_TOXIC_TERMS),
    (training.training_set_clean, training_sql.CLEAN_TRAINING_SET),
    (training.clean_comment_text, training_sql.CLEAN_TEXTS),
    (training.stratified_split, training_sql.STRATIFIED_SPLIT),
    (training.term_counts, training_sql.TERM_COUNTS),
    (training.idf_vocabulary, training_sql.IDF_VOCABULARY),
    (training.tfidf_weights, training_sql.TFIDF_WEIGHTS),
    (training.naive_bayes_fit, training_sql.NAIVE_BAYES_WEIGHTS),
    (training.holdout_predictions, training_sql.HOLDOUT_PREDICTIONS),
    (training.label_threshold_sweep, training_sql.THRESHOLD_SWEEP),
    (training.train_and_register_model, training_sql.TRAINING_RUN_LOG),
    (training.model_version_lineage, training_sql.VERSION_LINEAGE),
    (experiments.cross_validate_classifier, experiments_sql.FOLD_METRICS),
    (experiments.smoothing_grid_search, experiments_sql.SMOOTHING_METRICS),
    (experiments.learning_curve, experiments_sql.LEARNING_CURVE),
    (experiments.worst_holdout_mistakes, experiments_sql.TOP_MISCLASSIFICATIONS),
    (experiments.subtype_classifiers, experiments_sql.SUBTYPE_PREDICTIONS),
    (experiments.self_training_on_events, experiments_sql.SELF_TRAINED_PREDICTIONS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.pr_curve, evaluation_sql.PR_CURVE),
    (evaluation.ranking_metrics, evaluation_sql.RANKING_METRICS),
    (evaluation.best_run_holdout, evaluation_sql.SWEEP_WINNERS),
    (evaluation.decision_cutoff_tuning, evaluation_sql.TUNED_CUTOFFS),
    (evaluation.calibration_bins, evaluation_sql.CALIBRATION_BINS),
    (serving.batch_score_comments, serving_sql.COMMENT_SCORES),
    (serving.answer_prediction_requests, serving_sql.REQUEST_RESPONSES),
    (serving.serve_from_online_store, serving_sql.STORE_RESPONSES),
    (serving.wrong_text_answers, serving_sql.TEXT_MISMATCH_RESPONSES),
    (serving.promote_model_version, serving_sql.PROMOTED_STORE_SCORES),
    (serving.point_in_time_scoring, serving_sql.POINT_IN_TIME_SCORES),
    (serving.prediction_explanations, serving_sql.TERM_CONTRIBUTIONS),
    (serving.daily_review_queue, serving_sql.REVIEW_QUEUE),
    (serving.user_toxicity_profile, serving_sql.AUTHOR_PROFILES),
    (monitoring.registered_models_backtest, monitoring_sql.VERSION_BACKTEST),
    (monitoring.recall_by_subtype, monitoring_sql.SUBTYPE_RECALL),
    (monitoring.shadow_model_comparison, monitoring_sql.SHADOW_COMPARISON),
    (monitoring.live_quality_daily, monitoring_sql.LIVE_QUALITY),
    (monitoring.vocabulary_coverage_daily, monitoring_sql.VOCABULARY_COVERAGE),
    (monitoring.feature_drift_daily, monitoring_sql.FEATURE_DRIFT),
    (monitoring.score_drift_daily, monitoring_sql.SCORE_DRIFT),
    (events.event_rejects, events_sql.REJECTED_RECORDS),
    (events.feature_record_export, events_sql.EXPORTED_FIELDS),
    (events.feature_lookup, events_sql.LOOKED_UP_TEXTS),
    (events.short_id_collisions, events_sql.ID_COLLISIONS),
    (events.late_event_audit, events_sql.LATE_EVENTS),
    (events.feature_parity_audit, events_sql.UPPERCASE_PARITY_GAPS),
    (service.request_counter_series, service_sql.REQUEST_COUNTER),
    (service.latency_histogram, service_sql.LATENCY_HISTOGRAM),
    (service.request_health_hourly, service_sql.HOURLY_HEALTH),
    (service.wait_limit_tradeoff, service_sql.WAIT_LIMIT_TRADEOFF),
    (streams.online_feature_store, streams_sql.LATEST_FEATURES),
    (streams.replay_event_log, streams_sql.DECODED_EVENTS),
    (streams.stream_event_features, streams_sql.FEATURE_HISTORY),
    (streams.stream_dedup_events, streams_sql.DEDUPLICATED_EVENTS),
    (streams.stream_score_comments, streams_sql.EVENT_SCORES),
    (streams.stream_toxicity_windows, streams_sql.TOXICITY_WINDOWS),
    (streams.stream_repeat_offenders, streams_sql.OFFENDER_ALERTS),
    (streams.stream_user_sessions, streams_sql.USER_SESSIONS),
    (streams.stream_await_features, streams_sql.AWAITED_FEATURES),
    (streams.stream_service_metrics, streams_sql.INTERVAL_METRICS),
    (streams.stream_csv_to_silver, streams_sql.FIRST_DELIVERED_TEXTS),
    (streams.stream_mixed_deliveries, streams_sql.RECORDS_BY_HEADER),
    (streams.incremental_model_update, streams_sql.RETRAINED_WEIGHTS),
    (streams.train_promote_and_score, streams_sql.FIRST_RELEASE_SCORES),
]
# The reference SQL does not cover processing timestamps, JSON serialization or run IDs.
UNCHECKED_COLUMNS = {
    layers.silver_to_gold: ["feature_timestamp"],
    layers.refine_csv_to_gold: ["feature_timestamp"],
    events.publish_comment_events: ["payload"],
    training.model_version_lineage: ["run_id"],
}
CASES_BY_NAME = {
    query.__name__: (query, reference_sql) for query, reference_sql in CASES
}


def check(spark, folder, name):
    query, reference_sql = CASES_BY_NAME[name]
    result_df = query(spark, folder)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(query.output_schema).simpleString()
    )
    assert_matches_sql(
        result_df.drop(*UNCHECKED_COLUMNS.get(query, [])), folder, reference_sql
    )


def check_all_queries(request, spark, folder):
    """Run the checks, forbidding Cartesian products, nested loop joins and row-at-a-time UDFs.

    This applies to every executed plan, including materialized steps and micro-batches.
    """
    with recorded_work(spark) as metrics:
        futures = run_concurrently(request, partial(check, spark, folder))
    assert "Scan" in metrics.nodes
    assert not metrics.nodes & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
    return futures


@pytest.fixture(scope="module")
def on_given_tables(request, spark):
    return check_all_queries(request, spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    """Run the checks on edge-case data in a different session time zone.

    Broadcasts are almost entirely disabled to exercise the code paths for large inputs.
    """
    settings = {
        BROADCAST_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with changed_settings(spark, settings):
        return check_all_queries(request, spark, awkward_dir)


@pytest.mark.parametrize("name", CASES_BY_NAME)
def test_query_matches_sql_on_sample_data(on_given_tables, name):
    on_given_tables[name].result()


@pytest.mark.parametrize("name", CASES_BY_NAME)
def test_query_matches_sql_on_edge_case_data(on_awkward_tables, name):
    on_awkward_tables[name].result()
