"""Check metrics against hand-computed values and approximations against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.helpers import (
    assert_rows_equal,
    data_dir,
    create_df,
    run_sql,
    collect_sorted_rows,
)
from tonegauge.functions.metrics import predict_label
from tonegauge.operators import estimates
from tonegauge.operators import evaluation as measures
from tonegauge.queries import (
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    service,
    service_sql,
)


@pytest.fixture(params=["awkward", "sf0.001", "sf0.1"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


@pytest.fixture(scope="module")
def seven(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]
    scored_df = create_df(spark, rows, "label int, probability double")
    return scored_df.withColumn("prediction", predict_label())


def test_metrics_match_hand_computed_values(seven):
    average_precision = (1 + 2 / 3 + 3 / 4) / 3
    assert_rows_equal(
        measures.evaluate(seven),
        [(3, 4, 2 / 3, 2 / 3, 2 / 3, 0.875, average_precision)],
    )
    assert collect_sorted_rows(measures.confusion_matrix(seven)) == [
        (0, 0, 3),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 2),
    ]


def test_roc_curve_drops_intermediate_points_between_equal_steps(seven):
    points_df = measures.roc_curve(measures.cutoff_table(seven)).select("fp", "tp")
    assert collect_sorted_rows(points_df) == [(0, 0), (0, 1), (1, 2), (1, 3), (4, 3)]


@pytest.mark.parametrize(
    "recalls, winners", [([0.4, 0.7, 0.7], [1]), ([0.0, None], [])]
)
def test_selects_first_run_with_highest_nonzero_recall(spark, recalls, winners):
    runs_df = create_df(spark, enumerate(recalls), "position int, recall double")
    assert [
        row.position
        for row in measures.select_best_run(runs_df, ["position"]).collect()
    ] == winners


def test_exact_and_approximate_auc_on_tightly_clustered_scores(spark):
    scored_df = spark.range(200_000).selectExpr(
        "0 AS run",
        "int(id % 5 = 0) AS label",
        "if(id % 3 = 0, 1e-9, 1e-9 * (pmod(xxhash64(id), 9973) / 9973 + label / 4)) AS probability",
        "0 AS prediction",
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    expected_auc = evaluator.evaluate(scored_df)
    assert measures.evaluate(scored_df).first().roc_auc == pytest.approx(
        expected_auc, abs=1e-12
    )
    assert (
        abs(
            estimates.approx_roc_auc(scored_df, ["run"]).first().approx_auc
            - expected_auc
        )
        <= 0.003
    )


def test_approximate_auc_is_within_error_bound(spark, folder):
    exact_rows = collect_sorted_rows(run_sql(folder, evaluation_sql.RANKING_METRICS))
    approx_rows = collect_sorted_rows(evaluation.approx_roc_auc(spark, folder))
    for estimate, expected in zip(approx_rows, exact_rows, strict=True):
        assert estimate == pytest.approx(expected[:5], abs=0.003)


def test_bootstrap_interval_is_deterministic_and_close_to_normal_approximation(
    spark, folder
):
    intervals = collect_sorted_rows(evaluation.bootstrap_recall_interval(spark, folder))
    assert intervals == collect_sorted_rows(
        evaluation.bootstrap_recall_interval(spark, folder)
    )
    exact_recalls = run_sql(
        folder,
        """SELECT run_id, count(*), avg((probability > 0.5)::INT) FROM run_scores
           WHERE split_name = 'validation' AND true_label = 1 AND probability >= 0 GROUP BY 1""",
    )
    for (run_id, n, recall, lower, upper), expected in zip(
        intervals, collect_sorted_rows(exact_recalls), strict=True
    ):
        assert (run_id, n, recall) == pytest.approx(
            expected
        ) and 0 <= lower <= upper <= 1
        standard_error = math.sqrt(recall * (1 - recall) / n)
        normal_interval = (
            recall - 1.96 * standard_error,
            recall + 1.96 * standard_error,
        )
        assert (lower, upper) == pytest.approx(
            normal_interval, abs=0.3 * standard_error + 1 / n
        )


def reference_isotonic_fit(examples):
    """Fit isotonic regression with the max-min formula.

    The fit at index i is the max over start <= i of the min over end >= i of the mean
    label in [start, end]. Return the sorted distinct probabilities and their fitted values.
    """
    probabilities, labels = np.array(examples).T
    values, group_indices = np.unique(probabilities, return_inverse=True)
    counts = np.bincount(group_indices)
    positive_counts = np.bincount(group_indices, labels)
    fitted = np.zeros(len(values))
    for start in range(len(values)):
        means = positive_counts[start:].cumsum() / counts[start:].cumsum()
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return values.tolist(), fitted.tolist()


@pytest.mark.parametrize("partitions", ["8", "40"])
def test_isotonic_calibration_matches_reference(spark, configure, folder, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    scores = collect_sorted_rows(
        run_sql(folder, "FROM run_scores WHERE probability IS NOT NULL")
    )
    validation_by_run = defaultdict(list)
    for _, run_id, split, label, probability in scores:
        if split == "validation":
            validation_by_run[run_id].append((probability, label))
    fits_by_run = {
        run_id: reference_isotonic_fit(examples)
        for run_id, examples in validation_by_run.items()
    }

    def calibrate(run_id, probability):
        values, fitted = fits_by_run.get(run_id, ([], [None]))
        return fitted[max(bisect_right(values, probability) - 1, 0)]

    expected = [
        (i, run_id, calibrate(run_id, p))
        for i, run_id, split, _, p in scores
        if split == "test"
    ]
    assert_rows_equal(evaluation.isotonic_calibration(spark, folder), expected)


def test_latency_quantiles_are_within_rank_error_bound(spark, folder):
    latencies_by_day = dict(
        collect_sorted_rows(run_sql(folder, service_sql.DAILY_LATENCIES))
    )
    approx_quantiles = collect_sorted_rows(
        service.approx_latency_quantiles(spark, folder)
    )
    assert len(approx_quantiles) == 4 * len(latencies_by_day)
    for day, percentile, n, latency in approx_quantiles:
        assert n == len(latencies_by_day[day]) and latency in latencies_by_day[day]
        assert (
            bisect_left(latencies_by_day[day], latency)
            <= (percentile / 100 + 0.001) * n
        )
        assert (
            bisect_right(latencies_by_day[day], latency)
            >= (percentile / 100 - 0.001) * n
        )


def test_daily_distinct_counts_are_within_three_percent(spark, folder):
    exact_rows = collect_sorted_rows(
        run_sql(folder, monitoring_sql.DAILY_DISTINCT_COUNTS)
    )
    approx_rows = collect_sorted_rows(monitoring.approx_daily_distincts(spark, folder))
    for estimate, expected in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx([int(n) for n in expected[2:]], rel=0.03)


def test_frequent_unknown_terms_include_all_heavy_hitters_and_no_rare_terms(
    spark, folder
):
    exact_counts = dict(
        collect_sorted_rows(run_sql(folder, monitoring_sql.UNKNOWN_TERM_COUNTS))
    )
    n_total = sum(exact_counts.values())
    approx_rows = collect_sorted_rows(
        monitoring.approx_frequent_unknown_terms(spark, folder)
    )
    assert {term for term, n in exact_counts.items() if n >= 0.005 * n_total} <= {
        row[0] for row in approx_rows
    }
    for term, estimate, n_unknown in approx_rows:
        assert n_unknown == n_total and exact_counts[term] >= 0.004 * n_total
        assert abs(estimate - exact_counts[term]) <= 0.001 * n_total
