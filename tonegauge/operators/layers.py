"""Transform bronze ratings into deduplicated silver comments, gold features and training sets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.cleaning import cast_text
from tonegauge.functions.ratings import valid_score, has_valid_scores
from tonegauge.functions.text import comment_id, gold_feature_columns
from tonegauge.functions.times import feature_timestamp
from tonegauge.schemas import SCORES


def select_silver_columns(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, the comment text and the seven scores."""
    return bronze.select(*keep, "comment_text", *SCORES)


def filter_valid_scores(df: DataFrame, score_cols: Sequence[str] = SCORES) -> DataFrame:
    """Keep rows whose scores are all >= 0. Null and NaN are invalid; there is no upper bound."""
    return df.filter(has_valid_scores(score_cols))


def score_rejects(bronze: DataFrame) -> DataFrame:
    """Return the rows dropped by ``filter_valid_scores``, with the names of the invalid scores."""
    failed_scores = F.array_compact(
        F.array(*(F.when(~valid_score(name), name) for name in SCORES))
    )
    return bronze.filter(~has_valid_scores()).select(
        "row_id",
        "comment_text",
        F.array_join(failed_scores, ",").alias("failed_scores"),
        F.size(failed_scores).alias("n_failed"),
    )


def dedup_by_text(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by exact text, keeping the most toxic row; other scores break ties in order.

    Uses an aggregation so that duplicates of a frequent text are combined before the shuffle.
    """
    deduped = df.groupBy(*by, "comment_text").agg(
        F.max(F.struct(*SCORES)).alias("scores")
    )
    return deduped.select(*by, "comment_text", "scores.*")


def silver_comments(bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate scores, then deduplicate by text, so an invalid row never replaces a valid one."""
    return dedup_by_text(filter_valid_scores(select_silver_columns(bronze, by)), by)


def gold_features(
    silver: DataFrame, as_of: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the comment id, text features and toxicity for each silver row."""
    return silver.select(
        comment_id("comment_text").alias("comment_id"),
        "comment_text",
        *gold_feature_columns("comment_text"),
        "toxicity",
        feature_timestamp(as_of).alias("feature_timestamp"),
        *keep,
    )


def filter_valid_ratings(bronze: DataFrame) -> DataFrame:
    """Keep rows with valid scores and non-null text, including duplicates."""
    return filter_valid_scores(bronze).filter(F.col("comment_text").isNotNull())


def rated_corpus(
    bronze: DataFrame, score_cols: Sequence[str] = ("toxicity",), by: Sequence[str] = ()
) -> DataFrame:
    """Group valid ratings by text and take the maximum of each column in ``score_cols``."""
    grouped = filter_valid_ratings(bronze).groupBy(*by, "comment_text")
    return grouped.agg(*(F.max(name).alias(name) for name in score_cols))


def distinct_texts(bronze: DataFrame) -> DataFrame:
    """Return distinct non-null texts with their comment ids, regardless of score validity."""
    texts = bronze.select("comment_text").dropna().distinct()
    return texts.select(comment_id("comment_text").alias("comment_id"), "comment_text")


def clean_training_data(ratings: DataFrame) -> DataFrame:
    """Return distinct (text, toxicity) pairs with no missing values. Empty strings are kept."""
    pairs = ratings.select(cast_text("comment_text").alias("comment_text"), "toxicity")
    return pairs.dropna().distinct()
