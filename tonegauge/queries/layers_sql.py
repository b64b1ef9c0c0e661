"""DuckDB SQL queries for the medallion layers. Gold queries omit the processing timestamp."""

from tonegauge.queries.common_sql import (
    CORPUS_CTE,
    DELIVERED_CTE,
    SCORE_LIST,
    TEXTS_HASH,
    HAS_VALID_SCORES,
    SCORES_DESC,
    gold_features,
)
from tonegauge.schemas import SCORES, SUBTYPES


def _silver_cte(source: str) -> str:
    return f"""silver AS (
    SELECT comment_text, {SCORE_LIST} FROM {source} WHERE {HAS_VALID_SCORES}
    QUALIFY row_number() OVER (PARTITION BY comment_text ORDER BY {SCORES_DESC}) = 1
)"""


def _expectation_sql(table: str, expectation: str, column: str) -> str:
    failure_condition = {
        "not_null": f"{column} IS NULL",
        "non_negative": f"{column} < 0 OR isnan({column})",
        "unique": f"{column} IN (SELECT {column} FROM {table} GROUP BY 1 HAVING count(*) > 1)",
    }[expectation]
    return f"""SELECT '{expectation}' AS expectation, '{column}' AS column_name, count(*) AS element_count,
    count(*) FILTER ({failure_condition}) AS unexpected_count, unexpected_count = 0 AS success FROM {table}"""


_GOLD_COLUMNS = f"sha256(comment_text) AS comment_id, comment_text, {gold_features('comment_text')}, toxicity"

PARSED_DELIVERIES = f"WITH {DELIVERED_CTE} SELECT * EXCLUDE (load_date) FROM delivered"

SILVER_COMMENTS = f"WITH {_silver_cte('raw_comments')} SELECT * FROM silver"

SILVER_REPORT = f"""
WITH {_silver_cte("raw_comments")}, checks AS (
    {_expectation_sql("silver", "not_null", "comment_text")}
    UNION ALL {_expectation_sql("silver", "unique", "comment_text")}
    UNION ALL SELECT 'column_exists', unnest({["comment_text", *SUBTYPES]}), NULL, NULL, true
)
SELECT expectation, column_name, success, element_count, unexpected_count,
       bool_and(success) OVER () AS suite_success
FROM checks
"""

GOLD_FEATURES = f"WITH {_silver_cte('raw_comments')} SELECT {_GOLD_COLUMNS} FROM silver"

DELIVERED_GOLD_FEATURES = f"""
WITH {DELIVERED_CTE}, {_silver_cte("delivered")}
SELECT {_GOLD_COLUMNS}, bool_and(comment_text IS NOT NULL) OVER () AS validated FROM silver
"""

BRONZE_REPORT = "\nUNION ALL ".join(
    [
        _expectation_sql("raw_comments", "not_null", column)
        for column in ("comment_text", *SCORES)
    ]
    + [_expectation_sql("raw_comments", "non_negative", column) for column in SCORES]
    + [
        _expectation_sql("raw_comments", "unique", column)
        for column in ("row_id", "comment_text")
    ]
)

_FAILED_SCORE_EXPRS = ", ".join(
    f"if({name} >= 0 AND NOT isnan({name}), NULL, '{name}')" for name in SCORES
)

SCORE_REJECTS = f"""
SELECT row_id, comment_text, concat_ws(',', {_FAILED_SCORE_EXPRS}) AS failed_scores,
       len(string_split(failed_scores, ','))::INT AS n_failed
FROM raw_comments WHERE NOT ({HAS_VALID_SCORES})
"""

LOAD_VERDICTS = f"""
WITH {DELIVERED_CTE}, loads AS (
    SELECT load_date, count(*) AS n_records,
           count(DISTINCT comment_text) FILTER ({HAS_VALID_SCORES}) AS n_texts,
           count(*) FILTER ({HAS_VALID_SCORES} AND comment_text IS NULL) = 0 AS passed
    FROM delivered GROUP BY load_date
)
SELECT load_date, n_records, n_texts + if(passed, 0, 1) AS n_silver, passed,
       if(passed, n_texts, 0) AS n_published
FROM loads
"""

VISIBLE_AFTER_REFRESH = f"""
WITH {DELIVERED_CTE}, loads AS (
    SELECT load_date, count(*) FILTER (is_valid AND comment_text IS NULL) = 0 AS replaced,
           count(comment_text) AS n_texts, {TEXTS_HASH} AS dataset_hash
    FROM (SELECT DISTINCT load_date, {HAS_VALID_SCORES} AS is_valid,
                 if({HAS_VALID_SCORES}, comment_text, NULL) AS comment_text FROM delivered)
    GROUP BY load_date
), refreshes AS (
    SELECT load_date, replaced,
           max(load_date) FILTER (replaced) OVER (ORDER BY load_date) AS visible_load_date
    FROM loads
)
SELECT r.*, coalesce(n_texts, 0) AS n_silver, coalesce(n_texts, 0) AS n_gold, dataset_hash
FROM refreshes r LEFT JOIN loads ON loads.load_date = visible_load_date
"""

MERGED_GOLD = f"""
WITH {CORPUS_CTE}, {DELIVERED_CTE}, latest AS (
    SELECT comment_text, load_date, toxicity FROM delivered
    WHERE comment_text IS NOT NULL AND {HAS_VALID_SCORES}
    QUALIFY row_number() OVER (PARTITION BY comment_text ORDER BY load_date DESC, toxicity DESC) = 1
)
SELECT sha256(comment_text) AS comment_id, {gold_features("comment_text")},
       coalesce(latest.toxicity, corpus.toxicity) AS toxicity, load_date AS last_load_date,
       CASE WHEN load_date IS NULL THEN 'kept' WHEN label IS NULL THEN 'inserted'
            ELSE 'updated' END AS change_type
FROM corpus FULL JOIN latest USING (comment_text)
"""

TOXICITY_BANDS = f"""
WITH {_silver_cte("raw_comments")}
SELECT least(floor(toxicity * 10), 9)::INT AS band, count(*) AS n_comments,
       avg(comment_length) AS avg_length, avg(word_count) AS avg_words,
       avg(uppercase_ratio) AS avg_uppercase_ratio, avg(exclamation_count) AS avg_exclamations,
       avg(obscene) AS avg_obscene, avg(insult) AS avg_insult, avg(threat) AS avg_threat
FROM (SELECT *, {gold_features("comment_text")} FROM silver WHERE comment_text IS NOT NULL)
GROUP BY band
"""
