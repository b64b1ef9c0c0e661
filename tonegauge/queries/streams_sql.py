"""The final results of the streaming jobs in DuckDB SQL."""

from tonegauge.queries.common_sql import (
    REQUESTS_CTE,
    CSV_FIELDS,
    DECODED_CTE,
    DELIVERED_CTE,
    LIVE_CTE,
    ONLINE_FEATURES,
    PRODUCTION_VERSION_SQL,
    SCORE_LIST,
    HAS_VALID_SCORES,
    SCORES_DESC,
    interval_start,
    scoring_ctes,
    terms,
)
from tonegauge.queries.training_sql import FITTED, build_examples_ctes
from tonegauge.schemas import RAW_COMMENTS

_LIVE_SCORED = f"WITH {LIVE_CTE}, {scoring_ctes('SELECT message FROM live')}"

LATEST_FEATURES = f"""
WITH {DECODED_CTE}
SELECT 'comment:' || id AS store_key, {ONLINE_FEATURES}
FROM accepted QUALIFY seq = max(seq) OVER (PARTITION BY id)
"""

DECODED_EVENTS = f"WITH {DECODED_CTE} SELECT * FROM accepted"

FEATURE_HISTORY = (
    f"WITH {LIVE_CTE} SELECT seq, id, {ONLINE_FEATURES} FROM live WHERE id IS NOT NULL"
)

DEDUPLICATED_EVENTS = f"""
WITH {LIVE_CTE}
SELECT min(seq) AS seq, id, user_id, message, ts FROM live WHERE id IS NOT NULL GROUP BY ALL
"""

EVENT_SCORES = f"""
WITH {DECODED_CTE}, {scoring_ctes("SELECT message FROM accepted")}
SELECT seq, id AS comment_id, model_version, probability, prediction
FROM accepted JOIN scored ON text = message
"""

TOXICITY_WINDOWS = f"""{_LIVE_SCORED}
SELECT {interval_start("ts", 300)} - to_seconds(shift) AS window_start, count(*) AS n_events,
       sum(prediction)::BIGINT AS n_flagged, avg(prediction) AS flagged_share,
       avg(probability) AS mean_probability
FROM (SELECT *, unnest([0, 300]) AS shift FROM live WHERE ts IS NOT NULL)
JOIN scored ON text = message GROUP BY window_start
"""

OFFENDER_ALERTS = f"""{_LIVE_SCORED}
SELECT seq AS alert_seq, user_id, lag(seq, 2) OVER own AS first_seq, arrived_at AS alert_at
FROM live JOIN scored ON text = message WHERE user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id ORDER BY seq)
QUALIFY prediction + lag(prediction) OVER own + lag(prediction, 2) OVER own = 3
    AND lag(prediction, 3, 0) OVER own = 0
"""

USER_SESSIONS = f"""
WITH {LIVE_CTE}, marked AS (
    SELECT user_id, ts, {ONLINE_FEATURES},
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) > 1800000000
               AS after_gap
    FROM live WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       sum(comment_length)::BIGINT AS total_length,
       sum(exclamation_count)::BIGINT AS exclamation_count,
       sum(toxic_word_count)::BIGINT AS n_keyword_events
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts) AS burst
      FROM marked)
GROUP BY user_id, burst
"""

AWAITED_FEATURES = f"""
WITH {REQUESTS_CTE}, {LIVE_CTE}
SELECT request_id, min(seq) AS event_seq, arg_min(live.message, seq) AS comment_text,
       arg_min(arrived_at, seq) AS ready_at, count(seq) = 0 AS timed_out
FROM calls LEFT JOIN live
  ON id = comment_id AND epoch_us(arrived_at) - epoch_us(received_at) BETWEEN 0 AND 10000000
GROUP BY request_id
"""

INTERVAL_METRICS = f"""
WITH {REQUESTS_CTE}
SELECT {interval_start("received_at", 15)} AS window_start, count(*) AS n_requests,
       count(*) FILTER (succeeded) AS n_succeeded,
       coalesce(sum(latency_ms) FILTER (succeeded), 0)::BIGINT AS latency_sum_ms
FROM calls GROUP BY window_start
"""

FIRST_DELIVERED_TEXTS = f"""
WITH {DELIVERED_CTE}
SELECT comment_text, load_date AS first_load_date, {SCORE_LIST} FROM delivered WHERE {HAS_VALID_SCORES}
QUALIFY row_number() OVER (PARTITION BY comment_text ORDER BY load_date, {SCORES_DESC}) = 1
"""

RETRAINED_WEIGHTS = f"""
WITH {DELIVERED_CTE}, examples AS (
    SELECT comment_text AS text, (toxicity >= 0.5)::INT AS label
    FROM delivered WHERE comment_text IS NOT NULL AND {HAS_VALID_SCORES}
), {scoring_ctes("SELECT text FROM examples")}, masses AS (
    SELECT term, 1 + coalesce(sum(weight * (1 - label)), 0) AS mass_0,
           1 + coalesce(sum(weight * label), 0) AS mass_1
    FROM (SELECT term FROM model_terms WHERE model_version IN ({PRODUCTION_VERSION_SQL}))
    LEFT JOIN (FROM known JOIN examples USING (text)) USING (term) GROUP BY term
)
SELECT term, ln(mass_0 / sum(mass_0) OVER ()) AS log_theta_0,
       ln(mass_1 / sum(mass_1) OVER ()) AS log_theta_1,
       (SELECT count(*) FROM examples WHERE label = 0) AS n_docs_0,
       (SELECT count(*) FROM examples WHERE label = 1) AS n_docs_1
FROM masses
"""

FIRST_RELEASE_SCORES = f"""
WITH {build_examples_ctes()}, {FITTED}, {DECODED_CTE}, pulls AS (
    SELECT seq, sum(raw * log_ratio) / sqrt(sum(raw ^ 2)) AS evidence
    FROM (SELECT seq, sum(idf) AS raw, max(log_theta_1 - log_theta_0) AS log_ratio
          FROM (SELECT seq, unnest({terms("message")}) AS term FROM accepted)
          JOIN model USING (term) GROUP BY seq, term)
    GROUP BY seq
), odds AS (
    SELECT seq, (SELECT max(log_prior_1 - log_prior_0) FROM model) + coalesce(evidence, 0) AS z
    FROM accepted LEFT JOIN pulls USING (seq)
)
SELECT seq, 1::BIGINT AS model_version, 1 / (1 + exp(-z)) AS probability,
       (probability > 0.5)::INT AS prediction
FROM odds WHERE z IS NOT NULL
"""

_REVIEW_FIELDS = f"{RAW_COMMENTS}, queue text, note text, likes text"
_COLUMNS_BY_HEADER = ", ".join(
    f"try_cast(f[list_position(names, '{name}')] AS {data_type}) AS {name}"
    for name, data_type in map(str.split, _REVIEW_FIELDS.split(","))
)

RECORDS_BY_HEADER = f"""
SELECT load_date, {_COLUMNS_BY_HEADER}
FROM (SELECT load_date, string_split(csv_header, ',') AS names, {CSV_FIELDS} AS f
      FROM review_records)
"""
