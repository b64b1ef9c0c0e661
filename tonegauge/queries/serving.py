"""Queries for scoring with registered models and for moderation reports."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators import moderation
from tonegauge.operators.scoring import Scorer
from tonegauge.operators.tfidf import tokenize_documents
from tonegauge.operators.themes import comment_themes
from tonegauge.plans import serving
from tonegauge.queries.common import (
    bronze,
    events,
    live_comments,
    load_production_model,
    requests,
    returns,
    write_and_read_back,
)
from tonegauge.session import new_scratch_dir
from tonegauge.sources.registry import ModelRegistry
from tonegauge.sources.tables import stream_table
from tonegauge.streaming.features import OnlineFeatureStore


@returns(
    "comment_id string, model_version bigint, n_known_terms int, probability double, prediction int"
)
def batch_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bronze text with the production model and write the scores."""
    model = load_production_model(spark, data_dir)
    return write_and_read_back(
        serving.score_comments(bronze(spark, data_dir), model), "scores"
    )


@returns(
    "request_id bigint, comment_id string, toxicity_label int, toxicity_probability double, "
    "error string"
)
def answer_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label 1 (non-toxic), label 2 (toxic) or a timeout error for each logged request."""
    model = load_production_model(spark, data_dir)
    requests_df = requests(spark, data_dir)
    return serving.serve_requests(
        requests_df, events(spark, data_dir), model, label_offset=1
    )


@returns(serving.RESPONSE_SCHEMA)
def serve_from_online_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the comments into the online feature store, then serve every request from it."""
    model = load_production_model(spark, data_dir)
    store = OnlineFeatureStore(spark, new_scratch_dir(spark, "feature-store"))
    store.catch_up(stream_table(spark, data_dir, "comment_events"))
    requests_df = requests(spark, data_dir)
    responses_dir = new_scratch_dir(spark, "replies")
    return serving.serve_from_store(
        requests_df, store, model, responses_dir, label_offset=1
    )


@returns(
    "request_id bigint, comment_id string, served_seq bigint, own_probability double, "
    "served_probability double, label_changed boolean"
)
def wrong_text_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that were scored on the wrong text because a comment id was reused."""
    model = load_production_model(spark, data_dir)
    return serving.find_mismatched_responses(
        requests(spark, data_dir), events(spark, data_dir), model
    )


@returns("id string, model_version bigint, probability double, prediction int")
def promote_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staging model in a copy of the stage log and rescore the online store."""
    registry = ModelRegistry.at(spark, data_dir).fork_stages(
        new_scratch_dir(spark, "registry")
    )
    serving.promote_staging(registry)
    return write_and_read_back(
        serving.score_store(events(spark, data_dir), registry.model_read()), "scores"
    )


@returns("seq bigint, model_version bigint, probability double, prediction int")
def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event with the model version that was in production at its arrival time."""
    registry = ModelRegistry.at(spark, data_dir)
    return serving.score_as_of_arrival(live_comments(spark, data_dir), registry)


@returns("seq bigint, term_rank int, term string, contribution double")
def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms for each flagged live comment."""
    documents = tokenize_documents(live_comments(spark, data_dir), "message", "seq")
    return Scorer.of(load_production_model(spark, data_dir)).explain(documents)


@returns(
    "arrival_date date, queue_rank int, message string, probability double, n_events bigint, "
    "first_seq bigint"
)
def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's fifty most toxic distinct messages for moderator review."""
    model = load_production_model(spark, data_dir)
    return moderation.review_queue(live_comments(spark, data_dir), model)


@returns(
    "user_id string, n_events bigint, n_messages bigint, n_flagged bigint, "
    "mean_probability double, max_probability double, last_flagged_at timestamp"
)
def user_toxicity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment counts, flagged counts and toxicity scores per user."""
    model = load_production_model(spark, data_dir)
    return moderation.author_profiles(live_comments(spark, data_dir), model)


@returns(
    "theme_id int, top_terms string, n_events bigint, n_messages bigint, n_users bigint, "
    "mean_probability double, first_seen timestamp, last_seen timestamp, example_message string, "
    "example_share double"
)
def toxic_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the flagged live comments into themes to identify abuse types and campaigns."""
    return comment_themes(
        live_comments(spark, data_dir), load_production_model(spark, data_dir)
    )
