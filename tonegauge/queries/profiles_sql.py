"""DuckDB SQL queries for profiling the labeled data."""

from tonegauge.functions.text import GOLD_FEATURES
from tonegauge.queries.common_sql import (
    CORPUS_CTE,
    OUTCOME_COUNTS,
    RATES,
    HAS_VALID_SCORES,
    gold_features,
    terms,
)
from tonegauge.schemas import SCORES

LAYER_ROW_COUNTS = f"""
WITH valid AS (SELECT comment_text FROM raw_comments WHERE {HAS_VALID_SCORES}),
silver AS (SELECT DISTINCT comment_text FROM valid),
layers(step, layer, n_rows, n_texts) AS (
    SELECT 1, 'bronze', count(*), count(comment_text) FROM raw_comments
    UNION ALL SELECT 2, 'valid', count(*), count(comment_text) FROM valid
    UNION ALL SELECT 3, 'silver', count(*), count(comment_text) FROM silver
    UNION ALL SELECT 4, 'gold', count(*), count(comment_text) FROM silver
    UNION ALL SELECT 5, 'training', count(comment_text), count(comment_text) FROM silver
)
SELECT layer, n_rows, coalesce(lag(n_rows) OVER (ORDER BY step) - n_rows, 0) AS n_dropped,
       n_rows - n_texts AS n_null_text
FROM layers
"""

LABEL_CONFLICTS = f"""
SELECT sha256(comment_text) AS comment_id, count(*) AS n_rows,
       count(*) FILTER (toxicity >= 0.5) AS n_toxic,
       min(toxicity) AS min_toxicity, max(toxicity) AS max_toxicity
FROM raw_comments WHERE comment_text IS NOT NULL AND {HAS_VALID_SCORES}
GROUP BY comment_text HAVING min_toxicity < 0.5 AND max_toxicity >= 0.5
"""

SUMMARY_STATISTICS = f"""
WITH {CORPUS_CTE}, gold AS (SELECT label, toxicity, {gold_features("comment_text")} FROM corpus)
""" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS maximum FROM (SELECT {name}::DOUBLE AS x FROM gold)"""
    for name in ("label", "toxicity", *GOLD_FEATURES)
)

FEATURE_CORRELATIONS = f"""
WITH rated AS (
    SELECT *, {gold_features("comment_text")} FROM raw_comments
    WHERE comment_text IS NOT NULL AND {HAS_VALID_SCORES}
)
""" + "\nUNION ALL ".join(
    f"""SELECT '{feature}' AS feature, '{score}' AS score_name, count(*) AS n,
    nullif(corr({feature}, {score}), 'NaN'::DOUBLE) AS correlation FROM rated"""
    for feature in GOLD_FEATURES
    for score in SCORES
)

LABEL_BALANCE = f"WITH {CORPUS_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT {threshold}::DOUBLE AS label_threshold, {label} AS label,
    count(*) FILTER ((toxicity >= {threshold})::INT = {label}) AS n_comments,
    n_comments / nullif(count(*), 0) AS share FROM corpus"""
    for threshold in (0.3, 0.4, 0.5)
    for label in (0, 1)
)

DATASET_FINGERPRINT = f"""
WITH {CORPUS_CTE}
SELECT count(*) AS n_rows,
       md5(count(*) || ':' || coalesce(sum(('0x' || md5(comment_text)[:15])::BIGINT), 0))[:8]
           AS dataset_hash
FROM corpus
"""

KEYWORD_FLAG_QUALITY = f"""
WITH {CORPUS_CTE}, flagged AS (
    SELECT label, contains(lower(comment_text), 'stupid')::INT AS prediction FROM corpus
)
SELECT *, {RATES} FROM (SELECT {OUTCOME_COUNTS} FROM flagged)
"""

TOP_TOXIC_TERMS = f"""
WITH {CORPUS_CTE}, cells AS (
    SELECT term, sum(label) AS a, sum(1 - label) AS b,
           (SELECT sum(label) FROM corpus) - a AS c, (SELECT sum(1 - label) FROM corpus) - b AS d
    FROM (SELECT label, unnest(list_distinct({terms("comment_text")})) AS term FROM corpus)
    GROUP BY term
), leaning AS (
    SELECT *, (a + b + c + d) * (a * d - b * c) ^ 2 / ((a + b) * (c + d) * (a + c) * (b + d))
               AS chi_square
    FROM cells WHERE a * d > b * c
)
SELECT term, (row_number() OVER (ORDER BY round(chi_square, 6) DESC, term))::INT AS term_rank,
       a::BIGINT AS n_toxic, b::BIGINT AS n_other, chi_square
FROM leaning QUALIFY term_rank <= 100
"""
