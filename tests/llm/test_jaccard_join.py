"""Test the signature-tree Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    assert_matches_sql,
    data_dir,
    create_df,
    recorded_work,
    collect_sorted_rows,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)
from tonegauge.llm import queries, queries_sql
from tonegauge.llm.components import connected_components
from tonegauge.llm.jaccard_join import JaccardJoin
from tonegauge.llm.shingles import hashed_shingles, numbered_shingles
from tonegauge.llm.signature_tree import SignatureTree


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, percent=75):
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def roots(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("aAbé \n\x0b\x1f", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashed_and_numbered_shingle_counts_match_reference(texts, n):
    for shingle_fn in (hashed_shingles, numbered_shingles):
        sizes = np.bincount(shingle_fn(pa.array(texts), n)[0], minlength=len(texts))
        assert sizes.tolist() == [len(shingles(text, n)) for text in texts]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_signature_tree_does_not_prune_similar_pairs(percent):
    rng = random.Random(percent)
    base_sets = [rng.sample(range(400), rng.randint(1, 90)) for _ in range(12)]
    sets = {
        i: {t for t in rng.choice(base_sets) if rng.random() < 0.9} for i in range(150)
    }
    set_ids, tokens = np.array([(i, token) for i in sets for token in sets[i]]).T
    tree = SignatureTree(set_ids, tokens, len(sets), percent)
    actual_pairs = [
        (*sorted(pair), n) for batch in tree.similar_pairs() for *pair, n in zip(*batch)
    ]
    expected_pairs = brute_force_similar_pairs(sets, percent)
    assert sorted(actual_pairs) == [(*pair, n) for pair, n in expected_pairs.items()]
    assert tree.connect(np.arange(len(sets))).tolist() == list(
        roots(sets, expected_pairs).values()
    )


def test_components_and_links_match_brute_force(spark):
    rng = random.Random(1)
    hot_doc, shared_prefix, chain_words, boundary_doc = (
        generate_words(rng, n) for n in (90, 40, 200, 20)
    )
    texts = [
        apply_random_edits(rng, hot_doc, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(70)
    ]
    texts += [
        shared_prefix + generate_words(rng, rng.choice([4, 9, 60])) for _ in range(40)
    ]
    texts += [chain_words[start : start + 80] for start in range(0, 120, 10)]
    texts += [boundary_doc, boundary_doc[:16], boundary_doc[5:]]
    long_doc = generate_words(rng, 60_000)
    texts += [long_doc, apply_random_edits(rng, long_doc, 50)]
    docs = assign_random_ids(rng, [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2])
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs.items()}
    similar_pairs = brute_force_similar_pairs(shingle_sets)
    component_ids = roots(docs, similar_pairs)

    join = JaccardJoin(create_edge_case_df(spark, docs), tile_documents=6)
    components = collect_sorted_rows(join.components())
    assert [row[:3] for row in components] == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in sorted(docs)
    ]
    representative_ids = {row[3] for row in components}
    expected = [
        (*pair, n)
        for pair, n in similar_pairs.items()
        if representative_ids.issuperset(pair)
    ]
    assert collect_sorted_rows(join.links().drop("jaccard")) == expected


def test_large_near_duplicate_cluster_avoids_quadratic_shuffle(spark):
    rng = random.Random(2)
    original = generate_words(rng, 120)
    docs_df = create_df(
        spark,
        [(i, " ".join(apply_random_edits(rng, original, 1))) for i in range(1500)],
        DOCS_SCHEMA,
    )
    join = JaccardJoin(docs_df, tile_documents=16)
    with recorded_work(spark) as metrics:
        assert collect_sorted_rows(
            join.components().groupBy("component_id").count()
        ) == [(0, 1500)]
    assert max(metrics.shuffled_rows) < 12 * 1500


def test_connected_components_handles_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 40)
    edges = [*zip(nodes, nodes[1:]), *((5000, leaf) for leaf in range(2000, 2050))]
    actual = dict(
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
    )
    expected = roots({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_query_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.001")
    components_df = queries.near_duplicate_components(spark, sf_dir)
    assert_matches_sql(components_df, sf_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
