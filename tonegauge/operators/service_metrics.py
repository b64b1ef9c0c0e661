"""Traffic and latency metrics for the prediction service, derived from its request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonegauge.functions.metrics import total
from tonegauge.functions.requests import success_latency_ms
from tonegauge.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    interval_start,
    add_seconds,
    utc_date,
)
from tonegauge.operators.events import storable_events
from tonegauge.operators.joins import salted_lookup
from tonegauge.operators.ordering import range_slices, with_running_aggregates
from tonegauge.operators.requests import deduplicate_requests

SCRAPE_SECONDS = 15
# The default bucket bounds of a Prometheus histogram, in milliseconds.
LATENCY_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)
LATENCY_GOAL_MS = 1000
CANDIDATE_WAITS = (1, 2, 5, 10, 30, 60)
# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def request_count(requests: DataFrame, interval: int = SCRAPE_SECONDS) -> DataFrame:
    """Return the cumulative request count at the end of each scrape interval that had requests."""
    scrape_at = add_seconds(interval_start("received_at", interval), interval).alias(
        "scrape_at"
    )
    by_interval = deduplicate_requests(requests, scrape_at).groupBy("scrape_at")
    return with_running_aggregates(
        by_interval.agg(F.count("*").alias("n_requests")),
        order=["scrape_at"],
        slices=utc_date("scrape_at"),
        sums={"requests_total": F.col("n_requests")},
    ).select("scrape_at", "n_requests", "requests_total")


def latency_histogram(
    requests: DataFrame, bounds_ms: Sequence[int] = LATENCY_BOUNDS_MS
) -> DataFrame:
    """Return cumulative buckets, count and sum for successful requests; ``le`` is in seconds."""
    counts = {
        str(bound / 1000): F.count_if(F.col("latency") <= bound) for bound in bounds_ms
    }
    counts["+Inf"] = F.count("*")
    buckets = [
        F.struct(F.lit(le).alias("le"), n.alias("n")) for le, n in counts.items()
    ]
    summary = _successful_requests(requests).agg(
        F.array(*buckets).alias("buckets"),
        F.count("*").alias("total_n"),
        (total("latency") / 1000).alias("total_seconds"),
    )
    return summary.select(F.inline("buckets"), "total_n", "total_seconds")


def hourly_health(requests: DataFrame) -> DataFrame:
    """Compute hourly outcome counts, the share meeting the latency goal, and exact p95 latency."""
    deduped = deduplicate_requests(
        requests,
        interval_start("received_at", HOUR_SECONDS).alias("hour_start"),
        success_latency_ms().alias("latency"),
        F.col("latency_ms").isNull().alias("unanswered"),
    )
    n, latency = F.col("count"), F.col("latency")
    ranked = with_running_aggregates(
        deduped.groupBy("hour_start", "latency", "unanswered").count(),
        by=["hour_start"],
        order=["latency"],
        slices=range_slices(
            requests.select(success_latency_ms().alias("latency")), latency
        ),
        sums={"as_fast": F.when(latency.isNotNull(), n)},
    )
    in_tail = F.col("as_fast") * 100 >= F.col("as_fast_total") * 95
    return ranked.groupBy("hour_start").agg(
        total(n).alias("n_requests"),
        total(F.when(latency.isNotNull(), n)).alias("n_succeeded"),
        total(F.when(latency.isNull() & ~F.col("unanswered"), n)).alias("n_timed_out"),
        total(F.when(F.col("unanswered"), n)).alias("n_unanswered"),
        (total(F.when(latency < LATENCY_GOAL_MS, n)) / total(n)).alias(
            "subsecond_share"
        ),
        F.min(F.when(in_tail, latency)).alias("p95_ms"),
    )


def daily_latency_quantiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate daily latency percentiles of successful requests, using one sketch per day."""
    fractions = [percentile / 100 for percentile in percentiles]
    by_date = _successful_requests(requests).groupBy(
        utc_date("received_at").alias("request_date")
    )
    quantiles = by_date.agg(
        F.count("*").alias("n"),
        F.percentile_approx("latency", fractions, SKETCH_ACCURACY).alias("quantiles"),
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles"))
    exploded = quantiles.select("request_date", "n", pairs.alias("pct", "latency_ms"))
    return exploded.select("request_date", "pct", "n", "latency_ms")


def wait_tradeoff(
    requests: DataFrame, events: DataFrame, timeouts: Sequence[int] = CANDIDATE_WAITS
) -> DataFrame:
    """Compute the feature hit rate and mean blocking time of all requests for each timeout."""
    by_comment = storable_events(events).groupBy(F.col("id").alias("comment_id"))
    first_arrivals = by_comment.agg(F.min("arrived_at").alias("ready_at"))
    deduped = deduplicate_requests(requests, "comment_id", "received_at")
    lag_seconds = (
        F.unix_micros("ready_at") - F.unix_micros("received_at")
    ) / MICROS_PER_SECOND
    delays = salted_lookup(
        deduped, first_arrivals, "comment_id", spread_by="request_id"
    ).select(F.when(lag_seconds < 0, 0.0).otherwise(lag_seconds).alias("delay"))

    def summarize(timeout: int) -> Column:
        n_served = F.count_if(F.col("delay") <= timeout)
        return F.struct(
            F.lit(timeout).alias("wait_seconds"),
            F.count("*").alias("n_requests"),
            n_served.alias("n_served"),
            F.try_divide(n_served, F.count("*")).alias("served_share"),
            F.avg(F.least("delay", F.lit(timeout))).alias("mean_blocked_seconds"),
        )

    return delays.agg(F.array(*map(summarize, timeouts)).alias("limits")).select(
        F.inline("limits")
    )


def _successful_requests(requests: DataFrame) -> DataFrame:
    succeeded = requests.filter(success_latency_ms().isNotNull())
    return deduplicate_requests(
        succeeded, "received_at", F.col("latency_ms").alias("latency")
    )
