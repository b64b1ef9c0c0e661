"""The classifier training pipeline, from data splitting to evaluation, in DuckDB SQL.

The SQL fragments share the ``examples`` CTE: ``trial``, ``alpha``, the text and its id, ``label``
and ``split_name``. Each trial is fitted on its own train split.
"""

from tonegauge.queries.common_sql import (
    CORPUS_CTE,
    DELIVERED_CTE,
    TEXTS_HASH,
    HAS_VALID_SCORES,
    metrics_ctes,
    terms,
)

METRIC_LIST = "recall, precision, f1, roc_auc, avg_precision"


def build_split_ctes(thresholds: str = "[0.5]") -> str:
    """Build CTEs ending in ``ranked``: the corpus with a stratified split per label threshold."""
    return f"""{CORPUS_CTE}, labelled AS (
    SELECT * REPLACE ((toxicity >= threshold)::INT AS label)
    FROM (SELECT *, unnest({thresholds})::DOUBLE AS threshold FROM corpus)
), ranked AS (
    SELECT *, row_number() OVER (class ORDER BY md5('42:' || comment_id), comment_id) AS place,
           count(*) OVER class AS size,
           CASE WHEN place <= round(0.2 * size) THEN 'test'
                WHEN place <= round(0.36 * size) THEN 'validation' ELSE 'train' END AS split_name
    FROM labelled WINDOW class AS (PARTITION BY threshold, label)
)"""


def build_examples_ctes(thresholds: str = "[0.5]") -> str:
    """Build CTEs ending in ``examples``, with one trial per label threshold."""
    examples_sql = "SELECT *, threshold AS trial, 1 AS alpha FROM ranked"
    return f"{build_split_ctes(thresholds)}, examples AS ({examples_sql})"


COUNTS = f"""counts AS (
    SELECT comment_id, term, count(*) AS tf
    FROM (SELECT comment_id, unnest({terms("comment_text")}) AS term FROM corpus) GROUP BY ALL
)"""

FITTED = f"""{COUNTS}, sizes AS (
    SELECT trial, alpha, count(*) FILTER (split_name = 'train') AS n_train,
           count(*) FILTER (split_name = 'train' AND label = 1) AS n_toxic,
           count(*) FILTER (split_name = 'validation') AS n_validation,
           n_toxic BETWEEN 1 AND n_train - 1 AS fitted
    FROM examples GROUP BY trial, alpha
), vocabulary AS (
    SELECT trial, term, count(*) AS doc_freq, ln((1 + n_train) / (1 + count(*))) + 1 AS idf
    FROM examples JOIN counts USING (comment_id) JOIN sizes USING (trial)
    WHERE split_name = 'train' GROUP BY trial, term, n_train
), weights AS (
    SELECT trial, comment_id, split_name, label, term, idf,
           tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY trial, comment_id)) AS weight
    FROM examples JOIN counts USING (comment_id) JOIN vocabulary USING (trial, term)
), masses AS (
    SELECT trial, term, idf, sum(weight * (1 - label)) AS mass_0, sum(weight * label) AS mass_1
    FROM weights WHERE split_name = 'train' GROUP BY ALL
), model AS (
    SELECT trial, term, idf,
           ln((mass_0 + alpha) / sum(mass_0 + alpha) OVER (PARTITION BY trial)) AS log_theta_0,
           ln((mass_1 + alpha) / sum(mass_1 + alpha) OVER (PARTITION BY trial)) AS log_theta_1,
           ln(nullif(n_train - n_toxic, 0) / n_train) AS log_prior_0,
           ln(nullif(n_toxic, 0) / n_train) AS log_prior_1
    FROM masses JOIN sizes USING (trial) WHERE fitted
), held_out AS (
    SELECT trial, comment_id, split_name, label, fitted,
           if(fitted, 1 / (1 + (n_train - n_toxic) / n_toxic * exp(-coalesce(evidence, 0))), NULL)
               AS probability,
           (probability > 0.5)::INT AS prediction
    FROM examples JOIN sizes USING (trial)
    LEFT JOIN (SELECT trial, comment_id, sum(weight * (log_theta_1 - log_theta_0)) AS evidence
               FROM weights JOIN model USING (trial, term) GROUP BY ALL) USING (trial, comment_id)
    WHERE split_name <> 'train'
)"""

EVALUATED = f"""{FITTED}, settled AS (
    SELECT * REPLACE (round(probability, 9) AS probability) FROM held_out WHERE fitted
), {metrics_ctes("settled", "trial, split_name")}, runs AS (
    SELECT trial, n_train, n_validation, roc_auc,
           if(fitted, coalesce(COLUMNS('^(recall|precision|f1|avg_precision)$'), 0), NULL) AS '\\0'
    FROM sizes LEFT JOIN (FROM measured WHERE split_name = 'validation') USING (trial)
)"""


def is_best(tiebreaker: str) -> str:
    """Build SQL that flags the run with the highest recall above 0, breaking ties as given."""
    rank_expr = f"row_number() OVER (ORDER BY recall DESC NULLS LAST, {tiebreaker})"
    return f"coalesce(recall > 0 AND {rank_expr} = 1, false) AS is_best"


CLEAN_TRAINING_SET = """
SELECT DISTINCT comment_text, toxicity, (toxicity >= 0.5)::INT AS label
FROM raw_comments WHERE comment_text IS NOT NULL AND NOT isnan(toxicity)
"""

CLEAN_TEXTS = r"""
SELECT DISTINCT sha256(comment_text) AS comment_id,
       trim(regexp_replace(regexp_replace(lower(comment_text), '[[:punct:]\p{Nd}]', '', 'g'),
                           '[\p{Z}\x09-\x0d\x1c-\x1f\x{85}]+', ' ', 'g'), ' ') AS clean_text
FROM raw_comments WHERE comment_text IS NOT NULL
"""

STRATIFIED_SPLIT = (
    f"WITH {build_split_ctes()} SELECT comment_id, label, split_name FROM ranked"
)

TERM_COUNTS = f"WITH {CORPUS_CTE}, {COUNTS} SELECT * FROM counts"

_CLASSIFIER = f"WITH {build_examples_ctes()}, {FITTED}"

IDF_VOCABULARY = f"{_CLASSIFIER} SELECT term, doc_freq, idf FROM vocabulary"

TFIDF_WEIGHTS = (
    f"{_CLASSIFIER} SELECT comment_id, term, split_name, weight FROM weights"
)

NAIVE_BAYES_WEIGHTS = f"{_CLASSIFIER} SELECT * EXCLUDE (trial) FROM model"

HOLDOUT_PREDICTIONS = (
    f"{_CLASSIFIER} SELECT * EXCLUDE (trial, fitted) FROM held_out WHERE fitted"
)

THRESHOLD_SWEEP = f"""
WITH {build_examples_ctes("[0.3, 0.4, 0.5]")}, {EVALUATED}
SELECT trial AS label_threshold, n_train, n_validation, {METRIC_LIST}, {is_best("trial")} FROM runs
"""

TRAINING_RUN_LOG = f"""
WITH {build_examples_ctes()}, {EVALUATED}
SELECT 'threshold_0.5' AS run_name,
       unnest(['threshold', 'val_recall', 'val_precision', 'val_f1', 'val_roc_auc',
               'val_avg_precision']) AS entry,
       unnest([trial, {METRIC_LIST}]) AS entry_value
FROM runs
UNION ALL
SELECT 'best_model_registration',
       unnest(['best_threshold', 'dataset_row_count', 'test_recall', 'test_precision', 'test_f1',
               'test_roc_auc', 'test_avg_precision']),
       unnest([trial, (SELECT count(*) FROM corpus), {METRIC_LIST}])
FROM measured WHERE split_name = 'test' AND (SELECT recall FROM runs) > 0
"""


def _build_training_session_sql(session_no: int, source_sql: str) -> str:
    """Build SQL summarizing a training session on ``source_sql``; no row if no run is eligible."""
    return f"""(
WITH raw_comments AS ({source_sql}), {build_examples_ctes()}, {EVALUATED}, final_weights AS (
    SELECT comment_text, count(*) * idf AS weight, log_theta_1 - log_theta_0 AS log_ratio
    FROM (SELECT comment_text, unnest({terms("comment_text")}) AS term FROM final_texts)
    JOIN model USING (term) GROUP BY comment_text, term, idf, log_ratio
), final_odds AS (
    SELECT coalesce(sum(weight * log_ratio) / sqrt(sum(weight ^ 2)), 0)
           + (SELECT ln(n_toxic / (n_train - n_toxic)) FROM sizes WHERE fitted) AS log_odds
    FROM final_texts LEFT JOIN final_weights USING (comment_text) GROUP BY comment_text
)
SELECT {session_no} AS session_no,
       (SELECT count(DISTINCT [comment_text]) FROM raw_comments WHERE {HAS_VALID_SCORES}) AS gold_rows,
       8 AS gold_columns, (SELECT count(*) FROM corpus) AS dataset_row_count,
       (SELECT {TEXTS_HASH} FROM corpus) AS dataset_hash, recall AS val_recall,
       (SELECT recall FROM measured WHERE split_name = 'test') AS test_recall,
       (SELECT avg(1 / (1 + exp(-log_odds))) FROM final_odds) AS mean_probability
FROM runs WHERE recall > 0
)"""


# Run ids are omitted because they are randomly generated.
VERSION_LINEAGE = f"""
WITH {DELIVERED_CTE}, rated AS (FROM raw_comments),
all_rated AS (FROM rated UNION ALL BY NAME FROM delivered),
final_texts AS (
    SELECT DISTINCT comment_text FROM all_rated WHERE comment_text IS NOT NULL AND {HAS_VALID_SCORES}
)
SELECT row_number() OVER (ORDER BY session_no) AS model_version, *
FROM ({_build_training_session_sql(1, "FROM rated")} UNION ALL {_build_training_session_sql(2, "FROM all_rated")})
"""
