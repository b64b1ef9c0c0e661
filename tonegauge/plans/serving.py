"""Batch scoring of comments, requests and historical events with registered models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.binning import numeric_array_literal, search_sorted
from tonegauge.functions.metrics import is_flagged, predict_label
from tonegauge.functions.requests import wait_seconds
from tonegauge.operators.events import latest_messages
from tonegauge.operators.joins import TermIndex
from tonegauge.operators.layers import distinct_texts
from tonegauge.operators.models import NaiveBayesModel, TextModel, log_ratio
from tonegauge.operators.requests import (
    await_features,
    deduplicate_requests,
    prediction_response,
)
from tonegauge.operators.scoring import (
    Scorer,
    predict,
    probability_from_sums,
    term_contributions,
)
from tonegauge.operators.tfidf import tokenize_documents, explode_terms
from tonegauge.sources.batch_tables import BatchTable
from tonegauge.sources.registry import PRODUCTION, STAGING, ModelRegistry
from tonegauge.streaming.features import OnlineFeatureStore

RESPONSE_SCHEMA = (
    "request_id bigint, comment_id string, model_version bigint, toxicity_label int, "
    "toxicity_probability double, error string"
)


def score_comments(bronze: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Score each distinct comment text."""
    documents = tokenize_documents(distinct_texts(bronze), "comment_text", "comment_id")
    scored = Scorer.of(model).score(documents, details=True)
    return scored.select(
        "comment_id",
        model.version_column(),
        "n_known_terms",
        "probability",
        "prediction",
    )


def score_store(events: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Score the latest message for each id, which is the text held in the online store."""
    scored = predict(latest_messages(events), model, "message", "id")
    return scored.select("id", model.version_column(), "probability", "prediction")


def serve_requests(
    requests: DataFrame, events: DataFrame, model: TextModel, label_offset: int = 0
) -> DataFrame:
    """Respond to each request: wait for its comment and classify it, or report a timeout."""
    features = await_features(requests, events)
    return _build_responses(
        features.withColumn("found", F.col("seq").isNotNull()), model, label_offset
    )


def serve_from_store(
    requests: DataFrame,
    store: OnlineFeatureStore,
    model: NaiveBayesModel,
    path: str,
    label_offset: int = 0,
) -> DataFrame:
    """Serve requests from the online feature store and return the response table at ``path``.

    Requests that already have a response are skipped, so the job is idempotent. A request gets an
    error if its id is missing from the store or its timeout is not positive.
    """
    response_table = BatchTable(store.spark, path, RESPONSE_SCHEMA)
    pending_requests = requests.join(response_table.read(), "request_id", "left_anti")
    features = store.lookup(pending_requests, wait_seconds().alias("wait"))
    features = features.withColumn("found", F.col("found") & (F.col("wait") > 0))
    version = F.when(F.col("error").isNull(), model.version_column())
    responses = _build_responses(features, model, label_offset).withColumn(
        "model_version", version
    )
    response_table.write(max(response_table.batch_ids(), default=-1) + 1, responses)
    return response_table.read()


def find_mismatched_responses(
    requests: DataFrame, events: DataFrame, model: TextModel
) -> DataFrame:
    """Return requests whose served text differs from the submitted text, with both scores."""
    submitted = deduplicate_requests(requests, "message")
    joined = await_features(requests, events).join(submitted, "request_id")
    mismatched = joined.filter(F.col("comment_text") != F.col("message"))
    keys = ["request_id", "comment_id", "seq"]
    texts = mismatched.unpivot(keys, ["message", "comment_text"], "side", "text")
    submitted_probability, served_probability = (
        F.max(F.when(F.col("side") == side, F.col("probability")))
        for side in ("message", "comment_text")
    )
    return (
        predict(texts, model, "text", *keys, "side")
        .groupBy("request_id", "comment_id", F.col("seq").alias("served_seq"))
        .agg(
            submitted_probability.alias("own_probability"),
            served_probability.alias("served_probability"),
            (is_flagged(submitted_probability) != is_flagged(served_probability)).alias(
                "label_changed"
            ),
        )
    )


def promote_staging(registry: ModelRegistry) -> int | None:
    """Promote the staging model, if any, to production and return its version."""
    staging = registry.find(STAGING)
    if staging is None:
        return None
    registry.transition(staging.version, PRODUCTION)
    return staging.version


def production_timeline(registry: ModelRegistry) -> dict[int, int | None]:
    """Map each stage change time (epoch microseconds) to the resulting production version or ``None``.

    The stage log is safe to collect: it has one row per promotion, regardless of comment volume.
    """
    changes = registry.stage_changes().select(
        F.unix_micros("changed_at"), "change_id", "model_version", "stage"
    )
    latest, timeline = {}, {}
    for changed_at, change_id, version, stage in sorted(changes.collect()):
        latest[version] = max(
            latest.get(version, (change_id, stage)), (change_id, stage)
        )
        timeline[changed_at] = max(
            (
                v
                for v, (_, current_stage) in latest.items()
                if current_stage == PRODUCTION
            ),
            default=None,
        )
    return timeline


def score_as_of_arrival(events: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score each event with the production version as of its arrival; null if there was none.

    The version is found by binary search, and terms are looked up only in its vocabulary.
    """
    timeline = production_timeline(registry)
    versions = [None, *timeline.values()]
    intercepts = {model.version: model.intercept for model in registry.all_models()}
    period = search_sorted(list(timeline), F.unix_micros("arrived_at"), "bigint")
    versioned_events = events.withColumn("period", period).withColumn(
        "model_version", numeric_array_literal(versions, "bigint")[F.col("period")]
    )
    documents = tokenize_documents(
        versioned_events, "message", "seq", "model_version", "period"
    )

    production_terms = registry.terms().filter(
        F.col("model_version").isin(*set(versions))
    )
    weights = production_terms.select("model_version", "term", "idf", log_ratio())
    index = TermIndex(weights, on=["model_version"])
    intercept = numeric_array_literal([intercepts.get(v) for v in versions], "double")[
        F.col("period")
    ]
    sums = index.sums(explode_terms(documents), term_contributions())
    scored = sums.select(
        "seq", "model_version", probability_from_sums(intercept).alias("probability")
    )
    return scored.withColumn("prediction", predict_label())


def _build_responses(
    features: DataFrame, model: TextModel, label_offset: int
) -> DataFrame:
    scored = predict(
        features, model, "comment_text", "request_id", "comment_id", "wait", "found"
    )
    return prediction_response(scored, label_offset)
