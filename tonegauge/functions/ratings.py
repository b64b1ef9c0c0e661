"""Annotator scores and the labels derived from them."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonegauge.schemas import SCORES

LABEL_THRESHOLD = 0.5
CANDIDATE_THRESHOLDS = (0.3, 0.4, 0.5)


def valid_score(name: str) -> Column:
    """Check that a score is non-null, non-negative and not NaN. The result is never null.

    NaN needs an explicit check because Spark orders it above every number.
    """
    score = F.col(name)
    return score.isNotNull() & (score >= 0) & ~F.isnan(score)


def has_valid_scores(score_cols: Sequence[str] = SCORES) -> Column:
    """Return true if all ``score_cols`` contain valid scores."""
    return reduce(and_, map(valid_score, score_cols))


def binarize_label(
    score_col: str = "toxicity", threshold: float = LABEL_THRESHOLD
) -> Column:
    """Return 1 if the score is at least ``threshold``, otherwise 0."""
    return F.when(F.col(score_col) >= threshold, 1).otherwise(0)
