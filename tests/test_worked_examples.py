"""Check reports on small synthetic datasets against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, create_df, collect_sorted_rows
from tonegauge.operators.bayes import ClassStatistics, self_train
from tonegauge.operators.drift import score_drift
from tonegauge.operators.events import late_events
from tonegauge.operators.models import LogisticTextModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.service_metrics import wait_tradeoff
from tonegauge.operators.tfidf import tokenize_documents
from tonegauge.plans.experiments import compute_learning_curve, top_misclassifications
from tonegauge.plans.serving import find_mismatched_responses
from tonegauge.schemas import API_REQUESTS, COMMENT_EVENTS

RATED_SCHEMA = "comment_text string, toxicity double"


@pytest.fixture(scope="module")
def model(spark):
    """Model with single-term toxicity probabilities: "rude" 3/4, "vile" 15/16, "kind" 1/4."""
    odds = {"rude": 3, "vile": 15, "kind": 1 / 3}
    terms = [(term, 1.0, math.log(ratio)) for term, ratio in odds.items()]
    schema = "term string, idf double, coefficient double"
    return LogisticTextModel(create_df(spark, terms, schema), intercept=0.0)


def events(spark, *rows):
    """Build comment events from (id, message, seconds), with equal event and arrival times."""
    records = [
        (seq, comment_id, "u", text, at(time), at(time))
        for seq, (comment_id, text, time) in enumerate(rows)
    ]
    return create_df(spark, records, COMMENT_EVENTS)


def requests(spark, *rows):
    """Build API requests from (id, message, seconds)."""
    records = [
        (n, comment_id, "u", text, None, at(time), 5)
        for n, (comment_id, text, time) in enumerate(rows)
    ]
    return create_df(spark, records, API_REQUESTS)


def test_reused_comment_id_causes_mismatched_response(spark, model):
    requests_df = requests(spark, ("a", "rude", 0), ("a", "kind", 5))
    events_df = events(spark, ("a", "rude", 1), ("a", "kind", 6))
    assert_rows_equal(
        find_mismatched_responses(requests_df, events_df, model),
        [(1, "a", 0, 0.25, 0.75, True)],
    )


def test_longer_timeout_serves_more_requests_with_higher_latency(spark):
    requests_df = requests(
        spark, ("early", "", 10), ("soon", "", 10), ("slow", "", 10), ("lost", "", 10)
    )
    events_df = events(spark, ("early", "", 2), ("soon", "", 11), ("slow", "", 14))
    expected = [
        (1, 4, 2, 0.5, (0 + 1 + 1 + 1) / 4),
        (5, 4, 3, 0.75, (0 + 1 + 4 + 5) / 4),
    ]
    assert_rows_equal(wait_tradeoff(requests_df, events_df, [1, 5]), expected)


def test_only_events_more_than_five_seconds_behind_are_late(spark):
    events_df = events(spark, *(("a", "", time) for time in (20, 15, 14.5, 30, 0)))
    assert collect_sorted_rows(late_events(events_df)) == [
        (2, at(14.5), at(20), 5_500),
        (4, at(0), at(30), 30_000),
    ]


def test_explain_ranks_terms_by_positive_contribution(spark, model):
    events_df = events(spark, ("a", "rude rude vile kind kind", 0), ("b", "kind", 0))
    explanations = Scorer.of(model).explain(
        tokenize_documents(events_df, "message", "seq")
    )
    assert_rows_equal(
        explanations,
        [(0, 1, "vile", math.log(15) / 3), (0, 2, "rude", 2 * math.log(3) / 3)],
    )


def test_population_stability_index_for_one_shifted_comment(spark, model):
    # Two of the ten score bins swap the proportions 3/12 and 1/12.
    corpus = create_df(spark, [("kind", 0.0)], RATED_SCHEMA)
    drift = score_drift(events(spark, ("a", "rude", 0)), corpus, model)
    assert_rows_equal(
        drift.drop("arrival_date"), [(1, 1.0, 0.0, 2 * (2 / 12) * math.log(3))]
    )


def test_one_self_training_pass_adds_soft_labeled_example(spark):
    term_masses = [("rude", 1.0, 0.0, 2.0), ("kind", 1.0, 2.0, 0.0)]
    terms_df = create_df(
        spark, term_masses, "term string, idf double, mass_0 double, mass_1 double"
    )
    unlabeled_df = tokenize_documents(events(spark, ("a", "rude", 0)), "message")
    adapted_model = self_train(
        ClassStatistics.measure(terms_df, [2, 2]), unlabeled_df, passes=1, weight=1.0
    )
    # The supervised model scores "rude" at 3/4, so it adds 1/4 to class 0 and 3/4 to class 1.
    thetas = adapted_model.terms.select(
        "term", F.exp("log_theta_0"), F.exp("log_theta_1")
    )
    assert_rows_equal(
        thetas, [("kind", 3 / 4.25, 1 / 4.75), ("rude", 1.25 / 4.25, 3.75 / 4.75)]
    )
    assert math.exp(adapted_model.log_prior_1) == pytest.approx(2.75 / 5)


def test_learning_curve_uses_nested_stratified_subsets(spark):
    corpus = create_df(
        spark,
        [(f"{('kind', 'rude')[n % 2]} {n}", n % 2) for n in range(100)],
        RATED_SCHEMA,
    )
    curve = compute_learning_curve(corpus, [0.25, 1.0]).select(
        "train_share", "n_train", "n_terms", "f1"
    )
    assert_rows_equal(curve, [(0.25, 16, 2, 1.0), (1.0, 64, 2, 1.0)])


def test_all_toxic_validation_texts_are_false_negatives_without_predictive_terms(spark):
    # 25 of 100 rows are toxic, including 16 of the 64 training rows and 4 validation rows.
    corpus = create_df(
        spark, [(f"word {n}", int(n < 25)) for n in range(100)], RATED_SCHEMA
    )
    misclassified_df = top_misclassifications(corpus).select(
        "mistake", "mistake_rank", "toxicity", "probability"
    )
    assert_rows_equal(
        misclassified_df, [("miss", rank, 1.0, 0.25) for rank in (1, 2, 3, 4)]
    )
