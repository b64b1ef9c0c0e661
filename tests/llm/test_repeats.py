"""Check suffix-array deduplication against a brute-force scan of every substring."""

import random
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)
from tonegauge.llm.repeats import RepeatIndex, _anchor_postings
from tonegauge.llm.suffix_array import SuffixArray


def reference_retained_bytes(docs, min_bytes):
    seen_windows, results = set(), []
    for doc_id in sorted(docs):
        content, removed_offsets = (docs[doc_id] or "").encode(), set()
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen_windows:
                removed_offsets.update(range(start, start + min_bytes))
            seen_windows.add(content[start : start + min_bytes])
        retained_bytes = bytes(
            byte for offset, byte in enumerate(content) if offset not in removed_offsets
        )
        n_spans = sum(offset - 1 not in removed_offsets for offset in removed_offsets)
        results.append((doc_id, len(content), n_spans, retained_bytes))
    return results


def collect_removal_results(index):
    deduplicated_df = index.remove_later_occurrences()
    return collect_sorted_rows(
        deduplicated_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\n", max_size=25), min_size=1, max_size=4), st.integers(1, 4)
)
def test_maximal_repeats_and_occurrences_match_brute_force(texts, min_length):
    occurrences_by_substring = defaultdict(list)
    offset = 0
    for text in texts:
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = (
                    text[start - 1 : start] or offset,
                    text[end : end + 1] or offset,
                )
                occurrences_by_substring[text[start:end]].append(
                    (offset + start, *context)
                )
        offset += len(text) + 1
    expected = [
        (len(substring), [position for position, _, _ in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if all(len(set(values)) > 1 for values in zip(*occurrences))
    ]
    suffix_array = SuffixArray(pa.array(texts))
    repeats = suffix_array.maximal_repeats(min_length)
    actual = [
        (r.length, sorted(suffix_array.suffixes[r.low : r.high].tolist()))
        for r in repeats
    ]
    assert sorted(actual) == sorted(expected)


def test_removal_is_exact_when_oversized_buckets_are_split(spark):
    rng = random.Random(1)
    base_doc = generate_words(rng, 150)
    passage = generate_words(rng, 30)
    long_doc = generate_words(rng, 24_000)
    word_lists = [
        apply_random_edits(rng, base_doc, rng.choice([0, 0, 1, 3])) for _ in range(60)
    ]
    word_lists += [
        generate_words(rng, 5) + passage + generate_words(rng, 5) for _ in range(200)
    ]
    word_lists += [long_doc + long_doc[500:900], long_doc[16_000:], ["echo"] * 500]
    word_lists += [
        generate_words(rng, 3) + ["tick", "tock."] * rng.randrange(60) + ["x"]
        for _ in range(60)
    ]
    min_span = "".join(rng.choices("ABCDEFG", k=100))
    texts = [
        *map(" ".join, word_lists),
        "a" * 5000,
        "a" * 101,
        "b" * 100,
        "é" * 80,
        *EDGE_CASE_TEXTS,
    ]
    docs = assign_random_ids(
        rng,
        texts
        + [min_span, f"1{min_span}2", min_span[:99], min_span[:50], min_span[50:]],
    )
    index = RepeatIndex(create_edge_case_df(spark, docs), home_bytes=3000)
    assert collect_removal_results(index) == reference_retained_bytes(docs, 100)


def test_groups_include_non_adjacent_occurrences(spark):
    docs = {
        1: "xxabcdefghyy",
        2: "1abcdefgh2",
        3: "1abcdefgh2",
        4: "abcde!abcde",
        5: "unique",
    }
    index = RepeatIndex(create_df(spark, docs.items(), DOCS_SCHEMA), min_bytes=4)
    groups = defaultdict(list)
    for first_doc_id, first_start, length, doc_id, start in collect_sorted_rows(
        index.groups()
    ):
        assert (
            docs[doc_id][start : start + length]
            == docs[first_doc_id][first_start : first_start + length]
        )
        groups[docs[doc_id][start : start + length]].append((doc_id, start))
    assert groups["abcde"] == [(1, 2), (2, 1), (3, 1), (4, 0), (4, 6)]
    assert groups["abcdefgh"] == [(1, 2), (2, 1), (3, 1)]
    for substring, occurrences in groups.items():
        assert (
            len(occurrences) == sum(text.count(substring) for text in docs.values()) > 1
        )
    assert collect_removal_results(index) == reference_retained_bytes(docs, 4)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
    st.data(),
)
def test_identical_windows_share_anchor_across_distinct_postings(
    texts, window_bytes, data
):
    contents = pa.array(texts).cast(pa.binary())
    columns = {
        "doc_id": range(len(texts)),
        "origin": [0] * len(texts),
        "content": contents,
    }
    anchor_bytes = data.draw(st.sampled_from([window_bytes, (window_bytes + 1) // 2]))
    postings = []
    for batch in _anchor_postings(
        window_bytes, anchor_bytes, [pa.record_batch(columns)]
    ):
        postings += zip(
            batch["key"], batch["doc_id"], batch["start"], batch["n_windows"]
        )
    postings_by_window = defaultdict(list)
    for key, doc_id, first_start, n_windows in postings:
        for start in range(first_start, first_start + n_windows):
            postings_by_window[texts[doc_id][start : start + window_bytes]].append(
                (key, doc_id, first_start)
            )
    assert sum(map(len, postings_by_window.values())) == sum(
        max(len(t) - window_bytes + 1, 0) for t in texts
    )
    for matches in postings_by_window.values():
        assert len({key for key, *_ in matches}) == 1 and len(set(matches)) == len(
            matches
        )
