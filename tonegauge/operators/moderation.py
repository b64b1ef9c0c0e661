"""Moderation reports on live comments. Every row in ``events`` must have a message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.metrics import is_flagged, rounded_probability
from tonegauge.functions.text import digest
from tonegauge.functions.times import arrival_date
from tonegauge.operators.frames import top_per_group
from tonegauge.operators.joins import broadcast_if_small
from tonegauge.operators.models import TextModel
from tonegauge.operators.scoring import predict


def review_queue(events: DataFrame, model: TextModel, size: int = 50) -> DataFrame:
    """Return each day's most toxic flagged messages, deduplicated by text.

    The text is dropped before ranking and joined back only for the few top-ranked entries.
    """
    entries = events.groupBy(arrival_date(), "message").agg(
        F.count("*").alias("n_events"), F.min("seq").alias("first_seq")
    )
    scored = predict(entries, model, "message", "arrival_date", "first_seq", "n_events")
    order = [rounded_probability().desc(), "first_seq"]
    queue = top_per_group(
        scored.filter(is_flagged()), ["arrival_date"], order, size, "queue_rank"
    )
    messages = events.select(F.col("seq").alias("first_seq"), "message")
    return messages.join(broadcast_if_small(queue), "first_seq").select(
        "arrival_date", "queue_rank", "message", "probability", "n_events", "first_seq"
    )


def author_profiles(events: DataFrame, model: TextModel) -> DataFrame:
    """Aggregate message volume, flagged counts and toxicity probabilities per author."""
    user_events = events.filter(F.col("user_id").isNotNull())
    keys = ("seq", "user_id", "arrived_at", digest("message").alias("text"))
    return (
        predict(user_events, model, "message", *keys)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("text").alias("n_messages"),
            F.count_if(is_flagged()).alias("n_flagged"),
            F.avg("probability").alias("mean_probability"),
            F.max("probability").alias("max_probability"),
            F.max(F.when(is_flagged(), F.col("arrived_at"))).alias("last_flagged_at"),
        )
    )
