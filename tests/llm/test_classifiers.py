"""Test the SVM solver and kernel against their definitions, and both classifiers on held-out data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir, create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    generate_words,
)
from tonegauge.llm import queries
from tonegauge.llm.labelled import is_held_out, labelled_sample, training_labels
from tonegauge.llm.linear_svm import fit_linear_svm
from tonegauge.llm.quality import QualityClassifier
from tonegauge.llm.string_kernel import SubsequenceKernel, nystroem_map
from tonegauge.llm.toxic_cues import spelling_variants
from tonegauge.llm.toxicity import ToxicityClassifier

LABELS_SCHEMA = "doc_id bigint, label int"


def scores(spark, classifier, texts):
    scored_df = create_df(spark, enumerate(texts), DOCS_SCHEMA).select(
        "doc_id", classifier.score()
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(80, 3))
    y = np.sign(x[:, 0] + 0.5 + rng.normal(size=80))
    rows = [(slice(None), row) for row in x]
    weights = np.append(
        *fit_linear_svm(rows, y, np.ones(80), 3, tolerance=1e-6, max_passes=20_000)
    )

    def loss(w):
        return w @ w / 2 + np.maximum(1 - y * (x @ w[:3] + w[3]), 0).sum()

    assert all(
        loss(weights) <= loss(weights + step) for step in rng.normal(0, 0.01, (500, 4))
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_kernel_sums_gap_weighted_subsequences(order):
    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), order):
            weights[tuple(padded[i] for i in indices)] += 0.6 ** (
                indices[-1] - indices[0] + 1 - order
            )
        norm = np.linalg.norm(list(weights.values()))
        return {key: value / norm for key, value in weights.items()}

    landmarks = ["banana", "a", "cart"]
    words = ["banana", "ban4ana", "cat", "é😀", "n"]
    expected = [
        [
            sum(value * vectorize(b).get(key, 0) for key, value in vectorize(a).items())
            for b in landmarks
        ]
        for a in words
    ]
    kernel = SubsequenceKernel(landmarks, order, 0.6)
    np.testing.assert_allclose(kernel.cosines(words), expected, atol=1e-5)
    features = kernel.cosines(landmarks) @ nystroem_map(kernel.cosines(landmarks))
    np.testing.assert_allclose(
        features @ features.T, kernel.cosines(landmarks), atol=1e-5
    )


def test_sample_is_capped_per_class_and_excludes_held_out_and_invalid_labels(spark):
    docs_df = spark.range(300).selectExpr("id AS doc_id", "'text' AS text")
    rows = [*((i, i % 2) for i in range(400)), (0, 1), (None, 1), (5, None), (6, 7)]
    labels_df = training_labels(create_df(spark, rows, LABELS_SCHEMA), "label")
    sample_df = labelled_sample(docs_df, labels_df, per_class=70)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [(0, 70), (1, 70)]
    assert sample_df.filter(is_held_out() | (F.col("doc_id") == 0)).isEmpty()


def test_quality_classifier_generalizes_to_unseen_words_and_handles_edge_cases(spark):
    rng = random.Random(1)
    # Deliberately corrupt the text with all caps, pipe-delimited lists or repeated words.
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        " | ".join,
        lambda words: " ".join(word for word in words[:6] for _ in range(9)),
    ]
    docs = {
        i: (" ".join if i % 2 else corruptions[i % 3])(generate_words(rng, 60))
        for i in range(120)
    }
    labels_df = create_df(spark, [(i, i % 2) for i in docs], LABELS_SCHEMA)
    classifier = QualityClassifier.fit(create_edge_case_df(spark, docs), labels_df)
    unseen_words = (
        "we walked to the old harbour and watched some boats come in at dusk".split()
    )
    texts = [
        " ".join(unseen_words),
        " ".join(generate_words(rng, 80_000)),
        *(corrupt(unseen_words) for corrupt in corruptions),
    ]
    actual = scores(spark, classifier, texts + EDGE_CASE_TEXTS)
    assert [score >= 0.5 for score in actual[:5]] == [True, True, False, False, False]
    assert (
        all(0 <= score <= 1 for score in actual) and actual[5] == actual[6] == actual[7]
    )
    single_class_model = QualityClassifier.fit(
        create_edge_case_df(spark, docs), labels_df.filter("label = 1")
    )
    assert min(scores(spark, single_class_model, texts)) > 0.5


@pytest.mark.parametrize(
    "chunk, expected",
    [
        ("he11o", {"heiio", "hello"}),
        ("gooood", {"god", "good"}),
        ("n!ce!!", {"nice"}),
        *((chunk, set()) for chunk in ("plain", "wow!", "1000", "a1375", "!!!")),
    ],
)
def test_generates_spelling_variants_only_for_obfuscated_words(chunk, expected):
    assert spelling_variants(chunk) == expected


def test_toxicity_classifier_detects_obfuscated_insults(spark):
    rng = random.Random(1)
    # Synthetic sentences; every fourth one contains an insult.
    insults = ["idiot", "stupid", "worthless"]
    sentences = [
        (
            " ".join(generate_words(rng, 8) + [insults[i % 3]] * (i % 4 == 0)),
            int(i % 4 == 0),
        )
        for i in range(600)
    ]
    sentences += [(None, 1), ("", 0), ("unlabelled", None)]
    classifier = ToxicityClassifier.fit(
        create_df(spark, sentences, "text string, label int")
    )
    toxic = [
        "you IDIOT!",
        "i.d.i.o.t",
        "so s t u p i d",
        "stuupid",
        "worthxless",
        "a,idiot,b",
    ]
    toxic += [
        "id1ot",
        "$tup!d!!",
        "w0rth1e$s",
        "stuuuuupid",
        "worthlessssss",
        "iiiidi0t",
    ]
    toxic.append(" ".join(generate_words(rng, 80_000) + ["idiot"]))
    non_toxic = [
        "a studio",
        "an idiom worth less",
        " ".join(generate_words(rng, 80_000)),
        "x" * 50_000,
    ]
    non_toxic += [
        "stud10 54",
        "call 101 07",
        "sooooo good!!!",
        "info@idiom.example costs $5",
    ]
    actual = scores(spark, classifier, toxic + non_toxic + EDGE_CASE_TEXTS)
    assert [score >= 0.7 for score in actual] == [
        i < len(toxic) for i in range(len(actual))
    ]


@pytest.mark.parametrize(
    "query, label, least_f1",
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_f1_meets_threshold(spark, query, label, least_f1):
    sf_dir = data_dir("sf0.01")
    scored_df = query(spark, sf_dir).join(
        queries.read(spark, sf_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_sorted_rows(scored_df.filter("held_out").select(label, "predicted"))
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )
