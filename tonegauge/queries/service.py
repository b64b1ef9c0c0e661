"""Queries for prediction service traffic and latency metrics."""

from pyspark.sql import DataFrame, SparkSession

from tonegauge.operators import service_metrics
from tonegauge.queries.common import events, requests, returns


@returns("scrape_at timestamp, n_requests bigint, requests_total bigint")
def request_counter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cumulative request counter at a 15-second scrape interval."""
    return service_metrics.request_count(requests(spark, data_dir))


@returns("le string, n bigint, total_n bigint, total_seconds double")
def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative latency histogram of the successful requests."""
    return service_metrics.latency_histogram(requests(spark, data_dir))


@returns(
    "hour_start timestamp, n_requests bigint, n_succeeded bigint, n_timed_out bigint, "
    "n_unanswered bigint, subsecond_share double, p95_ms bigint"
)
def request_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, p95 latency and the fraction of sub-second responses per hour."""
    return service_metrics.hourly_health(requests(spark, data_dir))


@returns("request_date date, pct int, n bigint, latency_ms bigint")
def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's median and tail latency of successful requests."""
    return service_metrics.daily_latency_quantiles(requests(spark, data_dir))


@returns(
    "wait_seconds int, n_requests bigint, n_served bigint, served_share double, "
    "mean_blocked_seconds double"
)
def wait_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare success rate and mean blocking time across several feature lookup timeouts."""
    return service_metrics.wait_tradeoff(
        requests(spark, data_dir), events(spark, data_dir)
    )
