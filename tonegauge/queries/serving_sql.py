"""Scoring with registered models in DuckDB SQL."""

from tonegauge.queries.common_sql import REQUESTS_CTE, LIVE_CTE, STORE_CTE, scoring_ctes

_LIVE_SCORED = f"WITH {LIVE_CTE}, {scoring_ctes('SELECT message FROM live')}"
_PROMOTED_VERSION_QUERY = (
    "SELECT max(model_version) FROM stages WHERE stage IN ('Staging', 'Production')"
)

COMMENT_SCORES = f"""
WITH {scoring_ctes("SELECT comment_text FROM raw_comments")}
SELECT sha256(text) AS comment_id, model_version, n_known_terms, probability, prediction FROM scored
"""

_SERVED = f"""{REQUESTS_CTE}, served AS (
    SELECT request_id, comment_id, wait, calls.message AS sent_text,
           coalesce(arg_max(e.message, seq) FILTER (arrived_at <= received_at),
                    arg_min(e.message, seq)) AS text,
           coalesce(max(seq) FILTER (arrived_at <= received_at), min(seq)) AS served_seq
    FROM calls LEFT JOIN (FROM comment_events WHERE message IS NOT NULL) e
      ON id = comment_id AND epoch_us(arrived_at)
         <= if(wait > 0, epoch_us(received_at) + wait * 1000000, NULL)
    GROUP BY ALL
)"""

REQUEST_RESPONSES = f"""
WITH {_SERVED}, {scoring_ctes("SELECT text FROM served")}
SELECT request_id, comment_id, prediction + 1 AS toxicity_label,
       probability AS toxicity_probability,
       if(text IS NULL, 'comment not processed after ' || wait || 's', NULL) AS error
FROM served LEFT JOIN scored USING (text)
"""

STORE_RESPONSES = f"""
WITH {REQUESTS_CTE}, {STORE_CTE}, {scoring_ctes("SELECT message FROM store")}
SELECT request_id, comment_id, model_version, prediction + 1 AS toxicity_label,
       probability AS toxicity_probability,
       if(text IS NULL, 'comment not processed after ' || wait || 's', NULL) AS error
FROM calls LEFT JOIN (FROM store JOIN scored ON text = message) s ON id = comment_id AND wait > 0
"""

TEXT_MISMATCH_RESPONSES = f"""
WITH {_SERVED}, {scoring_ctes("SELECT unnest([text, sent_text]) FROM served")}
SELECT request_id, comment_id, served_seq, own.probability AS own_probability,
       other.probability AS served_probability, own.prediction <> other.prediction AS label_changed
FROM served JOIN scored other USING (text) JOIN scored own ON own.text = sent_text
WHERE served.text <> sent_text
"""

PROMOTED_STORE_SCORES = f"""
WITH {STORE_CTE}, {scoring_ctes("SELECT message FROM store", _PROMOTED_VERSION_QUERY)}
SELECT id, model_version, probability, prediction FROM store JOIN scored ON text = message
"""

POINT_IN_TIME_SCORES = f"""
WITH {LIVE_CTE}, {scoring_ctes("SELECT message FROM live", "SELECT model_version FROM model_versions")},
serving AS (
    SELECT seq, max(model_version) AS model_version
    FROM (SELECT seq, model_version FROM live JOIN stage_changes ON changed_at <= arrived_at
          GROUP BY ALL HAVING arg_max(stage, change_id) = 'Production')
    GROUP BY seq
)
SELECT seq, serving.model_version, probability, prediction
FROM live LEFT JOIN serving USING (seq)
LEFT JOIN scored ON text = message AND scored.model_version = serving.model_version
"""

TERM_CONTRIBUTIONS = f"""{_LIVE_SCORED}
SELECT seq,
       (row_number() OVER (PARTITION BY seq ORDER BY weight * log_ratio DESC, term))::INT
           AS term_rank,
       term, weight * log_ratio AS contribution
FROM scored JOIN known USING (text) JOIN live ON text = message
WHERE prediction = 1 AND log_ratio > 0 QUALIFY term_rank <= 3
"""

REVIEW_QUEUE = f"""{_LIVE_SCORED}
SELECT arrival_date,
       (row_number() OVER (
           PARTITION BY arrival_date ORDER BY round(probability, 9) DESC, min(seq)))::INT
           AS queue_rank,
       message, probability, count(*) AS n_events, min(seq) AS first_seq
FROM live JOIN scored ON text = message WHERE prediction = 1
GROUP BY arrival_date, message, probability QUALIFY queue_rank <= 50
"""

AUTHOR_PROFILES = f"""{_LIVE_SCORED}
SELECT user_id, count(*) AS n_events, count(DISTINCT message) AS n_messages,
       sum(prediction)::BIGINT AS n_flagged, avg(probability) AS mean_probability,
       max(probability) AS max_probability,
       max(arrived_at) FILTER (prediction = 1) AS last_flagged_at
FROM live JOIN scored ON text = message WHERE user_id IS NOT NULL GROUP BY user_id
"""
