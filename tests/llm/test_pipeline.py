"""Test the corpus pipeline on synthetic cases and every query on empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import create_df, run_concurrently, collect_sorted_rows, write_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    apply_random_edits,
    generate_words,
)
from tests.llm.test_chat import TURNS_SCHEMA
from tonegauge.llm import queries
from tonegauge.llm.chat import format_conversations, compute_audit_digests
from tonegauge.llm.corpus import store
from tonegauge.llm.mixing import word_count
from tonegauge.llm.vocabularies import Vocabulary

TABLES = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def empty_chat(spark, _):
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    return compute_audit_digests(
        format_conversations(create_df(spark, [], TURNS_SCHEMA), vocabulary)
    )


EMPTY_INPUT_QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.repeated_span_removal,
        queries.toxicity_scores,
        queries.document_token_counts,
        queries.benchmark_contamination,
        queries.page_main_texts,
        queries.source_mix,
        empty_chat,
    )
}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    docs = {i: " ".join(generate_words(rng, 120)) for i in range(60)}
    # Deliberately low-quality documents.
    low_quality_docs = {
        100 + i: "!! ".join(generate_words(rng, 60)).upper() for i in range(30)
    }
    benchmark_text = " ".join(generate_words(rng, 30))
    docs |= low_quality_docs | {
        200: docs[1],
        201: docs[2] + "\n",
        400: f"{' '.join(generate_words(rng, 90))} {benchmark_text}",
    }
    docs |= {
        300 + i: " ".join(apply_random_edits(rng, docs[3].split(), 1) + [f"end{i}"])
        for i in range(3)
    }
    edge_case_docs = dict(enumerate(EDGE_CASE_TEXTS, 900))
    labels = [(i, int(i not in low_quality_docs), 0) for i in docs if i % 10]
    write_rows(tmp_path / "labels.parquet", labels, TABLES["labels"])
    write_rows(
        tmp_path / "benchmark.parquet", [(0, benchmark_text)], TABLES["benchmark"]
    )

    docs_df = create_edge_case_df(spark, docs | edge_case_docs)
    docs_df = docs_df.selectExpr("*", "nullif(string(doc_id % 3), '0') AS source")
    columns = docs_df.columns
    remaining_ids = set(docs)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [low_quality_docs.keys(), {200, 2}, {300, 301, 302}, {400}]
    ):
        docs_df, remaining_ids = (
            store(stage(spark, docs_df, str(tmp_path)), name),
            remaining_ids - removed_ids,
        )
        assert docs_df.columns == columns
        assert {
            doc_id for doc_id, in collect_sorted_rows(docs_df.select("doc_id"))
        } & docs.keys() == remaining_ids, name
    mixed_df = mix_stage(spark, docs_df, str(tmp_path))
    n_words = [df.agg(F.sum(word_count())).first()[0] for df in (docs_df, mixed_df)]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_rows(input_dir / f"{name}.parquet", [], schema)
    return run_concurrently(
        request,
        lambda name: collect_sorted_rows(
            EMPTY_INPUT_QUERIES[name](spark, str(input_dir))
        ),
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_input_returns_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []
