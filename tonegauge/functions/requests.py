"""Derived columns for the prediction service's request log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TIMEOUT_SECONDS = 10


def wait_seconds() -> Column:
    """Return the request's feature lookup timeout in seconds."""
    return F.coalesce("max_wait", F.lit(DEFAULT_TIMEOUT_SECONDS)).cast("bigint")


def success_latency_ms() -> Column:
    """Return the latency if the request was served within its timeout, otherwise null."""
    latency = F.col("latency_ms")
    return F.when((wait_seconds() > 0) & (latency <= wait_seconds() * 1000), latency)
