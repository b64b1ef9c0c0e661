"""Check model training and scoring against hand-computed values and dense NumPy references."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, data_dir, create_df, collect_sorted_rows
from tonegauge.errors import NoEligibleRunError, SingleClassError
from tonegauge.functions.ratings import binarize_label
from tonegauge.operators.estimators import TextCleaner, ToxicityClassifier
from tonegauge.operators.evaluation import evaluate
from tonegauge.operators.joins import BROADCAST_SETTING
from tonegauge.operators.logistic import fit_feature_model, fit_text_model
from tonegauge.operators.scoring import predict
from tonegauge.operators.splits import stratified_split
from tonegauge.operators.tfidf import tokenize_documents
from tonegauge.operators.themes import comment_themes
from tonegauge.plans import refinery
from tonegauge.plans.training import train_and_register
from tonegauge.plans.trials import with_comment_id
from tonegauge.queries import common, experiments, serving, training
from tonegauge.sources.lakehouse import Lakehouse
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.run_log import RunLog

LABELLED_SCHEMA = "comment_text string, label int"
# Synthetic comments used as test data.
TINY_TRAINING_SET = [
    ("good day", 0),
    ("good good work", 0),
    ("nice day", 0),
    ("stupid work", 1),
    ("stupid stupid idiot", 1),
]


@pytest.fixture(scope="module")
def tiny_model(spark):
    return (
        ToxicityClassifier()
        .fit(create_df(spark, TINY_TRAINING_SET, LABELLED_SCHEMA))
        .model
    )


def test_pipeline_scores_match_hand_computed_values(spark):
    stages = [TextCleaner(), ToxicityClassifier(inputCol="clean_text")]
    model = Pipeline(stages=stages).fit(
        create_df(spark, TINY_TRAINING_SET, LABELLED_SCHEMA)
    )
    expected = [
        ("", 0.4, 0),
        ("STUPID idiot!!!", 0.671992, 1),
        ("good day", 0.186001, 0),
        ("unseen", 0.4, 0),
        ("work", 0.476175, 0),
        ("work", 0.476175, 0),
    ]
    scored_df = model.transform(
        create_df(spark, [row[:1] for row in expected], "comment_text string")
    )
    assert_rows_equal(
        scored_df.select("comment_text", F.round("probability", 6), "prediction"),
        expected,
    )


def test_pipeline_save_and_load_preserves_scores(spark, tmp_path):
    train_df = create_df(spark, TINY_TRAINING_SET, LABELLED_SCHEMA)
    model = Pipeline(
        stages=[TextCleaner(), ToxicityClassifier(inputCol="clean_text")]
    ).fit(train_df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_rows_equal(loaded_model.transform(train_df), model.transform(train_df))


def reference_tfidf(texts):
    """Return the sorted vocabulary, its IDF weights and the L2-normalized TF-IDF matrix."""
    terms = sorted({term for text in texts for term in text.split()})
    counts = np.array([[text.split().count(term) for term in terms] for text in texts])
    idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1
    norms = np.linalg.norm(counts * idf, axis=1, keepdims=True)
    return terms, idf, counts * idf / np.maximum(norms, 1e-12)


def test_term_probabilities_match_mllib(spark, tiny_model):
    terms, idf, weights = reference_tfidf([text for text, _ in TINY_TRAINING_SET])
    points = [
        (Vectors.dense(row), label)
        for row, (_, label) in zip(weights, TINY_TRAINING_SET)
    ]
    mllib_model = NaiveBayes(smoothing=1.0).fit(
        spark.createDataFrame(points, ["features", "label"])
    )
    assert_rows_equal(
        tiny_model.terms, list(zip(terms, idf, *mllib_model.theta.toArray()))
    )


def test_logistic_model_fits_distinct_coefficient_per_term(spark, configure):
    configure({BROADCAST_SETTING: "200"})
    texts, labels = zip(*TINY_TRAINING_SET, ("", 0))
    train_df = create_df(
        spark,
        zip(range(len(texts)), texts, labels),
        f"row_no bigint, {LABELLED_SCHEMA}",
    )
    model = fit_text_model(
        tokenize_documents(train_df, "comment_text", "row_no", "label"), tolerance=1e-6
    )
    terms, idf, x = reference_tfidf(texts)
    assert_rows_equal(model.coefficients.select("term", "idf"), list(zip(terms, idf)))
    coefficients = np.array(
        [coefficient for *_, coefficient in collect_sorted_rows(model.coefficients)]
    )
    residuals = 1 / (1 + np.exp(-x @ coefficients - model.intercept)) - labels
    assert len(set(coefficients)) == len(terms)
    assert np.abs([residuals.sum(), *(x.T @ residuals + coefficients)]).max() < 1e-3


def test_shifted_priors_flag_scores_above_threshold(spark, tiny_model):
    texts_df = create_df(spark, [("good day",), ("unseen",), ("work",)], "text string")
    scored_df = predict(texts_df, tiny_model.flagging_above(0.399999), "text", "text")
    assert collect_sorted_rows(scored_df.drop("probability")) == [
        ("good day", 0),
        ("unseen", 1),
        ("work", 1),
    ]


def test_fit_rejects_single_class_input(spark):
    with pytest.raises(SingleClassError):
        ToxicityClassifier().fit(
            create_df(spark, TINY_TRAINING_SET[:3], LABELLED_SCHEMA)
        )


def test_splits_have_exact_sizes_regardless_of_partitioning(spark, configure):
    comments_df = spark.range(1_000).selectExpr(
        "string(id) AS comment_id", "id / 1500 AS toxicity"
    )
    expected = collect_sorted_rows(stratified_split(comments_df, binarize_label()))
    configure({"spark.sql.shuffle.partitions": "37"})
    repartitioned_split_df = stratified_split(
        comments_df.repartition(5), binarize_label()
    )
    assert collect_sorted_rows(repartitioned_split_df) == expected
    sizes = collect_sorted_rows(
        repartitioned_split_df.groupBy("label", "split_name").count()
    )
    assert [size for *_, size in sizes] == [150, 480, 120, 50, 160, 40]


@pytest.fixture
def workbench(spark, tmp_path):
    def build_training_env(bronze_df):
        lake = Lakehouse(spark, str(tmp_path / "lake"))
        refinery.build_silver(lake, bronze_df)
        refinery.build_gold(lake)
        registry = ModelRegistry.at(spark, str(tmp_path / "models"))
        return lake, registry, RunLog(spark, str(tmp_path / "runs"))

    return build_training_env


def test_registered_best_model_matches_fitted_model_scores(
    spark, workbench, awkward_dir
):
    lake, registry, run_log = workbench(common.bronze(spark, awkward_dir))
    version = train_and_register(lake, registry, run_log, thresholds=[2.0, 0.5])

    assert (
        registry.find() is None and registry.versions().first().label_threshold == 0.5
    )
    expected_df = training.holdout_predictions(spark, awkward_dir).drop(
        "split_name", "label"
    )
    holdout_df = with_comment_id(common.corpus(spark, awkward_dir)).join(
        expected_df, "comment_id", "semi"
    )
    assert_rows_equal(
        predict(holdout_df, registry.load(version), "comment_text", "comment_id"),
        expected_df,
    )

    assert (
        len(run_log.history().filter("entry = 'dataset_hash'").first().entry_text) == 8
    )
    for table in ("confusion_matrix", "roc_curve", "pr_curve"):
        assert collect_sorted_rows(
            run_log.history(table).select("run_name", "split_name").distinct()
        ) == [
            ("best_model_registration", "test"),
            ("threshold_0.5", "validation"),
        ]


def test_logs_runs_and_skips_registration_when_no_run_is_eligible(
    spark, workbench, awkward_dir
):
    numeric_text = F.col("row_id").cast("string")
    digits_only_df = common.bronze(spark, awkward_dir).withColumn(
        "comment_text", numeric_text
    )
    lake, registry, run_log = workbench(digits_only_df)
    with pytest.raises(NoEligibleRunError):
        train_and_register(lake, registry, run_log, thresholds=[1.5])
    entries = dict(
        collect_sorted_rows(run_log.entries().select("entry", "entry_value"))
    )
    assert (entries["val_recall"], entries["val_roc_auc"]) == (0.0, 0.5)
    assert registry.versions().isEmpty()


def test_feature_model_minimizes_regularized_loss(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.exponential(30, 300), rng.normal(size=300), np.zeros(300)])
    y = (x[:, 0] > 70).astype(int)
    train_df = create_df(
        spark, zip(*x.T.tolist(), y.tolist()), "a double, b double, c double, label int"
    )
    model = fit_feature_model(train_df, ["a", "b", "c"])
    coefficients = np.array(list(model.coefficients.values()))
    residuals = np.exp(-np.logaddexp(0, -(x @ coefficients + model.intercept))) - y
    assert np.abs([residuals.sum(), *(x.T @ residuals + coefficients)]).max() < 1e-8


def test_feature_regression_matches_dense_fit(spark, awkward_dir):
    split_df = training.stratified_split(spark, awkward_dir)
    rows = (
        with_comment_id(common.corpus(spark, awkward_dir))
        .join(split_df, "comment_id")
        .collect()
    )

    def extract_features(text):
        uppercase_ratio = sum("A" <= c <= "Z" for c in text) / max(len(text), 1)
        return [
            1,
            *np.log1p([len(text), text.count(" ") + 1, text.count("!")]),
            uppercase_ratio,
        ]

    x = np.array([extract_features(row.comment_text) for row in rows])
    y = np.array([row.label for row in rows])
    train_mask = np.array([row.split_name == "train" for row in rows])
    l2_penalty = np.diag([0, 1, 1, 1, 1])
    weights = np.zeros(5)
    hessian_bound = x[train_mask].T @ x[train_mask] / 4 + l2_penalty
    for _ in range(2_000):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            hessian_bound, x[train_mask].T @ (p - y)[train_mask] + l2_penalty @ weights
        )

    expected = [
        (row.comment_id, row.split_name, row.label, probability)
        for row, probability in zip(rows, p)
        if row.split_name != "train"
    ]
    assert_rows_equal(
        experiments.feature_logistic_regression(spark, awkward_dir), expected
    )


def test_logistic_challenger_auc_is_comparable_to_naive_bayes(spark):
    input_dir = data_dir("sf0.01")
    challenger_df = experiments.logistic_text_classifier(spark, input_dir)
    champion_df = training.holdout_predictions(spark, input_dir).filter(
        "split_name = 'test'"
    )
    assert_rows_equal(
        challenger_df.select("comment_id", "label"),
        champion_df.select("comment_id", "label"),
    )
    assert (
        evaluate(challenger_df).first().roc_auc
        > evaluate(champion_df).first().roc_auc - 0.02
    )


def test_themes_recover_synthetic_topics_and_detect_spam_campaign(spark, tiny_model):
    topics = [["aa", "bb", "cc", "dd"], ["ww", "xx", "yy", "zz"]]
    messages = [
        f"idiot {a} {b} {words[0]}" for words in topics for a in words for b in words
    ]
    messages += [messages[0]] * 30 + ["stupid loner", "good day"]
    events_df = create_df(
        spark, enumerate(messages), "seq bigint, message string"
    ).selectExpr("*", "string(seq) AS user_id", "timestamp_seconds(seq) AS arrived_at")
    themes_df = comment_themes(events_df, tiny_model, n_terms=4)
    outlier, campaign, other = themes_df.orderBy("theme_id").collect()

    assert [
        sorted(theme.top_terms.split(", ")) for theme in (campaign, other)
    ] == topics
    assert (campaign.n_events, campaign.n_messages, other.n_events) == (46, 16, 16)
    assert (campaign.example_message, campaign.example_share) == (messages[0], 31 / 46)
    assert (outlier.theme_id, outlier.example_message) == (0, "stupid loner")


def test_themes_account_for_every_flagged_event(spark, awkward_dir):
    model = common.load_production_model(spark, awkward_dir)
    scored_df = predict(
        common.live_comments(spark, awkward_dir), model, "message", "seq"
    )
    themes = serving.toxic_comment_themes(spark, awkward_dir).collect()
    assert (
        sum(theme.n_events for theme in themes)
        == scored_df.filter("prediction = 1").count()
    )
