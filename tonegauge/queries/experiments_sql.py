"""DuckDB SQL queries for the experiments that have a closed-form solution."""

from tonegauge.queries.common_sql import terms
from tonegauge.queries.training_sql import (
    EVALUATED,
    FITTED,
    METRIC_LIST,
    build_examples_ctes,
    is_best,
    build_split_ctes,
)
from tonegauge.schemas import SUBTYPES

FOLD_METRICS = f"""
WITH {build_split_ctes()}, examples AS (
    SELECT trial, 1 AS alpha, comment_id, label,
           if((place - 1) % 5 = trial, 'validation', 'train') AS split_name
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS trial FROM ranked)
), {EVALUATED}
SELECT trial AS fold, n_train, n_validation AS n_held_out,
       (SELECT count(*) FROM vocabulary WHERE trial = runs.trial) AS n_terms, {METRIC_LIST}
FROM runs WHERE n_validation > 0
"""

SMOOTHING_METRICS = f"""
WITH {build_split_ctes()}, examples AS (
    SELECT *, trial AS alpha
    FROM (SELECT *, unnest([1, 0.3, 0.1, 0.03, 0.01])::DOUBLE AS trial FROM ranked)
), {EVALUATED}
SELECT trial AS alpha, {METRIC_LIST}, {is_best("trial DESC")} FROM runs
"""

LEARNING_CURVE = f"""
WITH {build_split_ctes()}, examples AS (
    SELECT *, 1 AS alpha
    FROM (SELECT *, unnest([0.125, 0.25, 0.5, 1])::DOUBLE AS trial FROM ranked)
    WHERE split_name <> 'train' OR size - place + 1 <= trial * (size - round(0.36 * size))
), {EVALUATED}
SELECT trial AS train_share, n_train,
       (SELECT count(*) FROM vocabulary WHERE trial = runs.trial) AS n_terms, {METRIC_LIST}
FROM runs
"""

TOP_MISCLASSIFICATIONS = f"""
WITH {build_examples_ctes()}, {FITTED}
SELECT if(label = 1, 'miss', 'false_alarm') AS mistake,
       (row_number() OVER (
           PARTITION BY label ORDER BY (2 * label - 1) * round(probability, 9), comment_id))::INT
           AS mistake_rank,
       comment_text, toxicity, probability
FROM held_out JOIN corpus USING (comment_id, label)
WHERE split_name = 'validation' AND label <> prediction QUALIFY mistake_rank <= 25
"""

SUBTYPE_PREDICTIONS = f"""
WITH {build_split_ctes()}, examples AS (
    SELECT unnest({list(SUBTYPES)}) AS trial, 1 AS alpha, comment_id, split_name,
           (unnest([{", ".join(SUBTYPES)}]) >= 0.5)::INT AS label
    FROM ranked
), {FITTED}
SELECT comment_id, trial AS subtype, label, probability, prediction
FROM held_out WHERE split_name = 'test'
"""


def _refit_ctes(step: int) -> str:
    """Build CTEs that refit on the previous step's soft labels and rescore every text."""
    return f"""ratios_{step} AS (
    SELECT term, ln(mass_1 / sum(mass_1) OVER ()) - ln(mass_0 / sum(mass_0) OVER ()) AS log_ratio
    FROM (SELECT term, 1 + sum(weight * share_0) AS mass_0, 1 + sum(weight * share_1) AS mass_1
          FROM all_weights JOIN shares_{step - 1} USING (comment_id) GROUP BY term)
), guesses_{step} AS MATERIALIZED (
    SELECT comment_id,
           1 / (1 + (SELECT sum(share_0) / sum(share_1) FROM shares_{step - 1})
                    * exp(-coalesce(sum(weight * log_ratio), 0))) AS probability
    FROM (SELECT comment_id FROM corpus UNION ALL SELECT comment_id FROM unrated)
    LEFT JOIN all_weights USING (comment_id) LEFT JOIN ratios_{step} USING (term)
    GROUP BY comment_id
), shares_{step} AS MATERIALIZED (
    FROM shares_0
    UNION ALL SELECT comment_id, 0.1 * (1 - probability), 0.1 * probability
    FROM guesses_{step} JOIN unrated USING (comment_id)
)"""


SELF_TRAINED_PREDICTIONS = f"""
WITH {build_examples_ctes()}, {FITTED}, unrated AS (
    SELECT DISTINCT sha256(message) AS comment_id, message FROM comment_events
    WHERE message IS NOT NULL AND message NOT IN (SELECT comment_text FROM corpus)
), all_weights AS MATERIALIZED (
    SELECT comment_id, term, weight FROM weights
    UNION ALL
    SELECT comment_id, term, sum(idf) / sqrt(sum(sum(idf) ^ 2) OVER (PARTITION BY comment_id))
    FROM (SELECT comment_id, unnest({terms("message")}) AS term FROM unrated)
    JOIN vocabulary USING (term) GROUP BY comment_id, term
), shares_0 AS (
    SELECT comment_id, (1 - label)::DOUBLE AS share_0, label::DOUBLE AS share_1
    FROM examples WHERE split_name = 'train'
), {", ".join(map(_refit_ctes, (1, 2, 3, 4)))}
SELECT comment_id, split_name, label, guesses_4.probability
FROM held_out JOIN guesses_4 USING (comment_id) WHERE fitted
"""
