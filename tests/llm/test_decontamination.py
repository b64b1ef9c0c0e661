"""Test alignment against reference Smith-Waterman, and detection of synthetic benchmark leaks."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    generate_words,
)
from tonegauge.llm.alignment import GAP, MATCH, MISMATCH, align
from tonegauge.llm.corpus import Corpus
from tonegauge.llm.decontamination import contamination_report, find_benchmark_matches

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else -MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - GAP, scores[i + 1, j] - GAP
            )
    return scores.max()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SEQUENCES, SEQUENCES)
def test_alignment_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_verbatim_and_edited_copies_without_false_positives(spark):
    rng = random.Random(1)
    items = [generate_words(rng, 30) for _ in range(4)]
    edited_item = [
        word if index % 4 else "other" for index, word in enumerate(items[1])
    ]
    contaminated = {
        1: generate_words(rng, 7)
        + [f"“{word.upper()}”," for word in items[0]]
        + generate_words(rng, 7),
        2: generate_words(rng, 20)
        + edited_item[:14]
        + ["an", "insertion"]
        + edited_item[15:],
        3: generate_words(rng, 50_000) + items[2][8:24],
        4: items[0] + items[1],
        5: ["前言春眠不觉晓，处处闻啼鸟。后记"],
        **{100 + i: generate_words(rng, 5) + items[3] for i in range(100)},
    }
    clean = {1000 + i: generate_words(rng, 200) for i in range(200)}
    clean |= {
        2000: items[0][:5] + generate_words(rng, 30),
        2001: sorted(items[0]),
        2002: ["too", "short"],
    }
    docs = {doc_id: " ".join(words) for doc_id, words in (contaminated | clean).items()}
    docs |= dict(enumerate(EDGE_CASE_TEXTS, 3000))
    rows = [
        *enumerate(map(" ".join, items)),
        (4, "春眠不觉晓处处闻啼鸟"),
        (5, "too short"),
    ]
    benchmark_df = create_df(
        spark, [*rows, rows[0], (6, None), (None, "")], ITEMS_SCHEMA
    )

    corpus = Corpus.of(create_edge_case_df(spark, docs))
    report = {
        row[0]: row[1:]
        for row in collect_sorted_rows(contamination_report(corpus, benchmark_df))
    }
    assert report.keys() == docs.keys()
    assert {doc_id for doc_id, row in report.items() if row[0]} == contaminated.keys()
    assert report[1] == (True, 1, 1.0, 0, 7, 37) and report[4][1] == 2
    assert report[3][3:] == (2, 50_000, 50_016) and 0.4 < report[2][2] < 0.7
    assert report[2000] == (False, 0, 0.0, None, None, None)

    blockwise_matches_df = find_benchmark_matches(corpus, benchmark_df, block_bytes=500)
    assert collect_sorted_rows(blockwise_matches_df.groupBy("doc_id").count()) == [
        (i, report[i][1]) for i in contaminated
    ]


def test_detects_edited_item_when_every_document_is_a_copy(spark):
    item = generate_words(random.Random(2), 30)
    edited_text = " ".join(word for index, word in enumerate(item) if index % 6)
    docs_df = create_df(spark, enumerate([edited_text] * 20), DOCS_SCHEMA)
    assert (
        find_benchmark_matches(
            docs_df, create_df(spark, [(0, " ".join(item))], ITEMS_SCHEMA)
        ).count()
        == 20
    )
