"""Tests for perfect hashing and exact deduplication against previously seen documents."""

import hashlib
import random

import numpy as np
import pytest

from tests.helpers import (
    assert_matches_sql,
    data_dir,
    create_df,
    collect_sorted_rows,
    write_rows,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    assign_random_ids,
    generate_words,
)
from tonegauge.llm import queries
from tonegauge.llm.exact_dedup import DigestIndex, find_exact_duplicates, fingerprints
from tonegauge.llm.perfect_hash import PerfectHash
from tonegauge.llm.queries_sql import EXACT_DUPLICATE_GROUPS


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 20_000])
def test_hash_is_minimal_and_perfect(n):
    digests = b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(2 * n))
    keys, unseen_keys = np.frombuffer(digests, "<u8").reshape(2, n, 4)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n))
    assert all(-1 <= slot < n for slot in perfect_hash.slots(unseen_keys))
    assert 8 * len(perfect_hash.bits) <= 4 * n + 512


def test_deduplicates_incoming_documents_against_saved_index(spark, tmp_path):
    history = [
        (1, "a b"),
        (2, "ab"),
        (3, "c"),
        *((100 + i, f"old {i}") for i in range(500)),
    ]
    duplicate_docs = [(11, "a\tb"), (12, " c "), (13, "new"), (14, "n e w")]
    unique_docs = [(1000 + i, f"other {i}") for i in range(500)]
    DigestIndex.build(fingerprints(create_df(spark, history, DOCS_SCHEMA))).save(
        f"{tmp_path}/index"
    )
    index = DigestIndex.load(spark, f"{tmp_path}/index")
    resolved_df = index.resolve(
        fingerprints(create_df(spark, duplicate_docs + unique_docs, DOCS_SCHEMA))
    )
    assert collect_sorted_rows(resolved_df.drop("text_sha256")) == [
        (11, 1, 3, False, True),
        (12, 12, 2, True, True),
        (13, 14, 2, False, False),
        (14, 14, 2, True, False),
        *((doc_id, doc_id, 1, True, False) for doc_id, _ in unique_docs),
    ]


def test_edge_case_documents_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    hot_key_texts = [
        rng.choice(["", " ", "\r\n", "\f"]).join(["hot", "text"]) for _ in range(200)
    ]
    random_texts = [" ".join(generate_words(rng, 1)) for _ in range(400)]
    docs = assign_random_ids(
        rng,
        [
            *hot_key_texts,
            *random_texts,
            *EDGE_CASE_TEXTS * 2,
            "hot text",
            *["x " * 500_000] * 2,
        ],
    )
    write_rows(tmp_path / "documents.parquet", docs.items(), DOCS_SCHEMA)
    groups_df = find_exact_duplicates(create_edge_case_df(spark, docs)).drop(
        "in_history"
    )
    assert_matches_sql(groups_df, str(tmp_path), EXACT_DUPLICATE_GROUPS)


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.01")
    groups_df = queries.exact_duplicate_groups(spark, sf_dir)
    assert_matches_sql(groups_df, sf_dir, EXACT_DUPLICATE_GROUPS)
