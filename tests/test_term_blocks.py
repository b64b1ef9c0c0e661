"""Tests for packed term blocks. All texts are synthetic; some are deliberately invalid UTF-8."""

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, create_df, recorded_work
from tonegauge.operators.models import NaiveBayesModel
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.term_blocks import BLOCK_BYTES_SETTING, KeyedBlocks, pack_texts
from tonegauge.operators.tfidf import tokenize_documents, term_counts
from tonegauge.plans import refinery
from tonegauge.plans.training import train_and_register
from tonegauge.schemas import SCORES
from tonegauge.sources.lakehouse import Lakehouse
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.run_log import RunLog
from tonegauge.streaming.retraining import Retrainer

TEXTS_SCHEMA = "i bigint, t string"


def get_term_counts(blocks):
    def unpack_block(block):
        keys = block.documents["i"].take(block.rows)
        terms = block.terms.take(block.places)
        return pa.table({"i": keys, "term": terms, "tf": block.tf})

    return blocks.map(unpack_block, "i bigint, term string, tf int")


def create_rated_df(spark, start, end):
    """Create distinct comments from a small shared vocabulary, rating odd ids as toxic."""
    return spark.range(start, end, numPartitions=2).selectExpr(
        "concat(if(id % 2 = 1, 'rude words ', 'kind words '), id) AS comment_text",
        *(f"double(id % 2) AS {score}" for score in SCORES),
        "date '2025-02-03' AS load_date",
    )


def test_blocks_match_tokenizer_for_all_unicode_characters(spark):
    chars = [chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000]
    texts = [
        " ".join(f"Ab{c}c {c}" for c in chars[n : n + 512])
        for n in range(0, 0x110000, 512)
    ]
    df = create_df(
        spark,
        list(enumerate([*texts, None, "", "ΟΔΟΣ. e-mail2 x\0yz", "a"])),
        TEXTS_SCHEMA,
    )
    df = df.union(spark.sql("SELECT -1L, string(x'6162ff6364c3')"))
    df = df.union(
        create_df(spark, [(-2 - n, f"Ab{chr(n)}cd") for n in range(128)], TEXTS_SCHEMA)
    )
    assert_rows_equal(
        get_term_counts(pack_texts(df, "t")),
        term_counts(tokenize_documents(df, "t", "i")),
    )


@pytest.mark.parametrize("size", [1, 50, 10_000])
def test_block_scores_match_document_scores_for_any_block_size(spark, configure, size):
    configure({BLOCK_BYTES_SETTING: str(size)})
    texts = ["rude rude kind", None, "", "unknown", "kind " * 40, "rude"]
    df = create_df(spark, list(enumerate(texts)), TEXTS_SCHEMA).coalesce(1)
    schema = "term string, idf double, log_theta_0 double, log_theta_1 double"
    terms = [("rude", 1.5, -3.0, -1.0), ("kind", 2.0, -0.5, -2.0)]
    models = [
        NaiveBayesModel(create_df(spark, terms[:n], schema), -0.2, -1.7) for n in (1, 2)
    ]
    scorer = Scorer.of(*models)
    score_exprs = ["i", "probabilities[0]", "probabilities[1]"]
    expected = scorer.score_all(tokenize_documents(df, "t", "i")).selectExpr(
        *score_exprs
    )
    assert_rows_equal(
        scorer.score_blocks(pack_texts(df, "t"), "i").selectExpr(*score_exprs), expected
    )


def test_keyed_blocks_upsert_until_capacity_is_exceeded(spark, configure):
    configure({BLOCK_BYTES_SETTING: "100"})
    initial = dict(enumerate(["old words words", None, "gone", "", "old too"] * 3))
    updates = {2: "new words", 4: None, 99: "added old old"}
    blocks = KeyedBlocks.of(create_df(spark, initial.items(), TEXTS_SCHEMA), "t", "i")
    blocks = blocks.upsert(create_df(spark, updates.items(), TEXTS_SCHEMA)).upsert(
        create_df(spark, [], TEXTS_SCHEMA)
    )
    expected = tokenize_documents(
        create_df(spark, (initial | updates).items(), TEXTS_SCHEMA), "t", "i"
    )
    assert_rows_equal(get_term_counts(blocks), term_counts(expected))
    assert_rows_equal(
        blocks.map(lambda block: block.documents, blocks.keys), expected.select("i")
    )
    assert blocks.upsert(create_df(spark, [(100, "long " * 200)], TEXTS_SCHEMA)) is None


def test_retraining_resumes_from_stored_tokenized_corpus(spark, tmp_path):
    registry = ModelRegistry.at(spark, str(tmp_path / "models"))
    job = Retrainer(spark, str(tmp_path / "job"), registry)
    key_cols = (
        F.sha2("comment_text", 256).alias("comment_id"),
        F.expr("int(toxicity) AS label"),
    )
    job.corpus.upsert(
        0, tokenize_documents(create_rated_df(spark, 0, 200), "comment_text", *key_cols)
    )
    job.process_step(create_rated_df(spark, 0, 0), 1)
    assert_rows_equal(
        registry.model_read().terms.select("term"), [("kind",), ("rude",), ("words",)]
    )


def test_retraining_does_not_shuffle_per_document_rows(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    job = Retrainer(
        spark, str(tmp_path / "job"), ModelRegistry.at(spark, str(tmp_path / "models"))
    )
    job.seed(create_rated_df(spark, 0, 4000))
    job.process_step(create_rated_df(spark, 4000, 4020), 1)
    with recorded_work(spark) as metrics:
        job.process_step(create_rated_df(spark, 4010, 4040), 2)
    first, second = sorted(job.result().select("n_train", "candidate_f1").collect())
    assert 2000 < first.n_train < second.n_train and second.candidate_f1 == 1
    assert max(metrics.shuffled_rows) < 200


def test_training_and_saved_pipeline_do_not_explode_documents_into_terms(
    spark, tmp_path
):
    padding = " ".join(f"w{letter}" for letter in "abcdefghijklmnopqrst")
    padded_text = F.concat_ws(" ", "comment_text", F.lit(padding))
    df = create_rated_df(spark, 0, 2000).withColumn("comment_text", padded_text)
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    registry = ModelRegistry.at(spark, str(tmp_path / "models"))
    refinery.build_silver(lake, df)
    refinery.build_gold(lake)
    with recorded_work(spark) as metrics:
        train_and_register(
            lake, registry, RunLog(spark, str(tmp_path / "runs")), save_unit=True
        )
        scored_df = PipelineModel.load(registry.versions().first().artifact).transform(
            df
        )
        assert scored_df.filter("prediction = toxicity").count() == 2000
    assert max(metrics.output_rows) == 2000
