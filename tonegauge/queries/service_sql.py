"""DuckDB SQL queries for prediction service metrics."""

from tonegauge.queries.common_sql import REQUESTS_CTE, interval_start, utc_date

REQUEST_COUNTER = f"""
WITH {REQUESTS_CTE}
SELECT {interval_start("received_at", 15)} + INTERVAL 15 SECOND AS scrape_at,
       count(*) AS n_requests, (sum(count(*)) OVER (ORDER BY scrape_at))::BIGINT AS requests_total
FROM calls GROUP BY scrape_at
"""

LATENCY_HISTOGRAM = f"""
WITH {REQUESTS_CTE}, latencies AS (SELECT latency_ms / 1000 AS seconds FROM calls WHERE succeeded)
SELECT le, (SELECT count(*) FROM latencies WHERE seconds <= le::DOUBLE) AS n,
       (SELECT count(*) FROM latencies) AS total_n,
       (SELECT coalesce(fsum(seconds), 0) FROM latencies) AS total_seconds
FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5',
             '5.0', '7.5', '10.0', '+Inf']) bounds(le)
"""

HOURLY_HEALTH = f"""
WITH {REQUESTS_CTE}, hours AS (
    SELECT {interval_start("received_at", 3600)} AS hour_start, count(*) AS n_requests,
           count(*) FILTER (succeeded) AS n_succeeded,
           count(latency_ms) FILTER (NOT succeeded) AS n_timed_out,
           count(*) - count(latency_ms) AS n_unanswered,
           count(*) FILTER (succeeded AND latency_ms < 1000) / count(*) AS subsecond_share,
           list(latency_ms ORDER BY latency_ms) FILTER (succeeded) AS latencies
    FROM calls GROUP BY hour_start
)
SELECT * EXCLUDE (latencies), latencies[(n_succeeded * 95 + 99) // 100] AS p95_ms FROM hours
"""

DAILY_LATENCIES = f"""
WITH {REQUESTS_CTE}
SELECT {utc_date("received_at")} AS request_date, list(latency_ms ORDER BY latency_ms) AS latencies
FROM calls WHERE succeeded GROUP BY request_date
"""

WAIT_LIMIT_TRADEOFF = f"""
WITH {REQUESTS_CTE}, delays AS (
    SELECT (SELECT min(greatest(epoch_us(arrived_at) - epoch_us(received_at), 0)) / 1000000
            FROM comment_events e WHERE id = comment_id AND e.message IS NOT NULL) AS delay
    FROM calls
)
""" + "\nUNION ALL ".join(
    f"""SELECT {wait} AS wait_seconds, count(*) AS n_requests,
    count(*) FILTER (delay <= {wait}) AS n_served, n_served / nullif(n_requests, 0) AS served_share,
    avg(least(delay, {wait})) AS mean_blocked_seconds FROM delays"""
    for wait in (1, 2, 5, 10, 30, 60)
)
