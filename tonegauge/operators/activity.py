"""Per-user sessionization and streak detection over comment events.

A single user, such as a relay account, may produce a large share of all events. To handle this
skew, no step shuffles all of a user's events into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonegauge.functions import text
from tonegauge.functions.times import interval_start, add_seconds
from tonegauge.operators.frames import top_per_group
from tonegauge.operators.ordering import hot_key_slices, with_running_aggregates

SESSION_GAP_SECONDS = 30 * 60
SESSION_TOTALS = ("n_events", "total_length", "exclamation_count", "n_keyword_events")


def build_session_fragments(
    events: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each user's events into ``gap``-second buckets, which cannot span two sessions."""
    time_buckets = events.groupBy("user_id", interval_start("ts", gap).alias("slot"))
    return time_buckets.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_events"),
        F.sum(text.comment_length("message")).alias("total_length"),
        F.sum(text.exclamation_count("message")).alias("exclamation_count"),
        F.sum(text.toxic_word_count("message")).alias("n_keyword_events"),
    ).drop("slot")


def merge_sessions(fragments: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge a user's fragments or sessions that overlap or are at most ``gap`` seconds apart.

    A user has at most one fragment per time bucket, so the window partition size depends on the
    time span rather than the number of events.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (F.col("first_ts") <= add_seconds(previous_end, gap)).eqNullSafe(
        True
    )
    return (
        fragments.withColumn("opened", F.when(~is_same_session, F.col("first_ts")))
        .withColumn("first_ts", F.max("opened").over(user_window))
        .groupBy("user_id", "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"),
            *(F.sum(c).alias(c) for c in SESSION_TOTALS)
        )
    )


def find_flagged_streaks(scored_df: DataFrame, length: int) -> DataFrame:
    """Return one row per streak of a user's consecutive flagged events.

    ``scored_df`` should be materialized and include ``user_id``, ``seq`` and ``prediction``.
    ``head`` holds ``seq`` and ``arrived_at`` of the streak's first ``length`` events, and
    ``is_open`` is true if no unflagged event has ended the streak yet.
    """
    is_flagged = F.col("prediction") == 1
    unflagged_seq = F.when(~is_flagged, F.col("seq"))
    with_streak_end = with_running_aggregates(
        scored_df,
        by=["user_id"],
        order=[F.desc("seq")],
        slices=hot_key_slices(scored_df, ["user_id"], F.bitwise_not("seq")),
        minima={"ended_by": unflagged_seq},
    )
    first_events = top_per_group(
        with_streak_end.filter(is_flagged),
        ["user_id", "ended_by"],
        ["seq"],
        length,
        "place",
    )
    return first_events.groupBy("user_id", "ended_by").agg(
        F.sort_array(F.collect_list(F.struct("seq", "arrived_at"))).alias("head"),
        F.col("ended_by").isNull().alias("is_open"),
    )
