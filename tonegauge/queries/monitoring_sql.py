"""The model and traffic monitors in DuckDB SQL. What a query estimates is stated exactly."""

from tonegauge.functions.text import GOLD_FEATURES
from tonegauge.queries.common_sql import (
    CORPUS_CTE,
    LIVE_CTE,
    OUTCOME_COUNTS,
    RATES,
    gold_features,
    scoring_ctes,
)
from tonegauge.schemas import SUBTYPES

_WITH_LIVE_SCORES = f"WITH {LIVE_CTE}, {scoring_ctes('SELECT message FROM live')}"
_CORPUS_TEXTS = "SELECT comment_text FROM corpus"

VERSION_BACKTEST = f"""
WITH {CORPUS_CTE}, {scoring_ctes(_CORPUS_TEXTS, "SELECT model_version FROM model_versions")}
SELECT *, {RATES}
FROM (SELECT model_version, {OUTCOME_COUNTS}
      FROM model_versions LEFT JOIN scored USING (model_version)
      LEFT JOIN corpus ON text = comment_text GROUP BY model_version)
"""

SUBTYPE_RECALL = f"WITH {CORPUS_CTE}, {scoring_ctes(_CORPUS_TEXTS)}\n" + "\nUNION ALL ".join(
    f"""SELECT '{subtype}' AS subtype, count(*) AS n_comments,
    count(*) FILTER (prediction = 1) AS n_flagged, avg(prediction) AS recall,
    avg(probability) AS mean_probability
    FROM corpus JOIN scored ON text = comment_text WHERE {subtype} >= 0.5"""
    for subtype in SUBTYPES
)

SHADOW_COMPARISON = f"""
WITH {LIVE_CTE}, {scoring_ctes("SELECT message FROM live", "SELECT model_version FROM stages")}, pairs AS (
    SELECT text, max(probability) FILTER (stage = 'Production') AS production,
           max(probability) FILTER (stage = 'Staging') AS staging
    FROM scored JOIN stages USING (model_version) GROUP BY text
)
SELECT arrival_date, count(*) AS n_events,
       count(*) FILTER (production > 0.5 AND staging > 0.5) AS n_both,
       count(*) FILTER (production > 0.5 AND staging <= 0.5) AS n_production_only,
       count(*) FILTER (production <= 0.5 AND staging > 0.5) AS n_staging_only,
       avg(abs(production - staging)) AS mean_abs_diff
FROM live JOIN pairs ON text = message WHERE production + staging IS NOT NULL GROUP BY arrival_date
"""

LIVE_QUALITY = f"""{_WITH_LIVE_SCORES}, {CORPUS_CTE}, days AS (
    SELECT arrival_date, count(*) AS n_events, count(label) AS n_rated, {OUTCOME_COUNTS}
    FROM live JOIN scored ON text = message LEFT JOIN corpus ON comment_text = message
    GROUP BY arrival_date
)
SELECT * EXCLUDE (tn, f1) FROM (SELECT *, {RATES} FROM days)
"""

VOCABULARY_COVERAGE = f"""{_WITH_LIVE_SCORES}, coverage AS (
    SELECT text, sum(tokens.tf) AS n_all, sum(tokens.tf) FILTER (weight IS NULL) AS n_new
    FROM tokens LEFT JOIN known USING (text, term) GROUP BY text
)
SELECT arrival_date, count(*) AS n_events, coalesce(sum(n_all), 0)::BIGINT AS n_tokens,
       coalesce(sum(n_new), 0)::BIGINT AS n_unknown,
       n_unknown / nullif(n_tokens, 0) AS unknown_share,
       count(*) FILTER (n_known_terms = 0) AS n_prior_only
FROM scored LEFT JOIN coverage USING (text) JOIN live ON text = message GROUP BY arrival_date
"""

UNKNOWN_TERM_COUNTS = f"""{_WITH_LIVE_SCORES}
SELECT term, sum(tf)::BIGINT AS n
FROM tokens ANTI JOIN known USING (term) JOIN live ON text = message GROUP BY term
"""

FEATURE_DRIFT = f"""
WITH {LIVE_CTE}, {CORPUS_CTE}, samples AS (
    SELECT arrival_date, 1 AS is_live, {gold_features("message")} FROM live
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT arrival_date) FROM live)), 0,
           {gold_features("comment_text")}
    FROM corpus
), gaps AS (
    SELECT *, abs(sum(is_live) OVER (day ORDER BY x) / sum(is_live) OVER day
                  - sum(1 - is_live) OVER (day ORDER BY x) / nullif(sum(1 - is_live) OVER day, 0))
               AS gap
    FROM (SELECT arrival_date, is_live, unnest({list(GOLD_FEATURES)}) AS feature,
                 unnest([{", ".join(GOLD_FEATURES)}]) AS x FROM samples)
    WINDOW day AS (PARTITION BY arrival_date, feature)
)
SELECT arrival_date, feature, sum(is_live)::BIGINT AS n_events,
       avg(x) FILTER (is_live = 0) AS baseline_mean, avg(x) FILTER (is_live = 1) AS day_mean,
       max(gap) AS ks_distance
FROM gaps GROUP BY ALL
"""

_SCORE_BIN_PROPORTIONS = ", ".join(
    f"(count(*) FILTER (least(floor(probability * 10), 9) = {i}) + 0.5) / (count(*) + 5)"
    for i in range(10)
)

SCORE_DRIFT = f"""
WITH {LIVE_CTE}, {CORPUS_CTE}, {scoring_ctes(f"SELECT message FROM live UNION {_CORPUS_TEXTS}")}, baseline AS (
    SELECT avg(prediction) AS flagged_share, [{_SCORE_BIN_PROPORTIONS}] AS shares
    FROM corpus JOIN scored ON text = comment_text
), tenths AS (
    SELECT arrival_date, count(*) AS n_events, avg(prediction) AS flagged_share,
           unnest([{_SCORE_BIN_PROPORTIONS}]) AS share, unnest((SELECT shares FROM baseline)) AS expected
    FROM live JOIN scored ON text = message GROUP BY arrival_date
)
SELECT arrival_date, n_events, flagged_share,
       (SELECT flagged_share FROM baseline) AS baseline_flagged_share,
       sum((share - expected) * ln(share / expected)) AS stability_index
FROM tenths GROUP BY arrival_date, n_events, flagged_share
"""

DAILY_DISTINCT_COUNTS = f"""
WITH {LIVE_CTE}, stored AS (
    SELECT *, min(arrival_date) OVER (PARTITION BY id) AS first_date FROM live WHERE id IS NOT NULL
)
SELECT arrival_date, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT message) AS n_messages,
       sum(count(DISTINCT id) FILTER (first_date = arrival_date)) OVER (ORDER BY arrival_date)
           AS n_store_keys
FROM stored GROUP BY arrival_date
"""
