"""DuckDB SQL queries for evaluating past training runs."""

from tonegauge.queries.common_sql import OUTCOME_COUNTS, RATES, metrics_ctes

_EXAMPLES_CTE = """examples AS (
    SELECT *, true_label AS label, (probability > 0.5)::INT AS prediction
    FROM run_scores WHERE probability IS NOT NULL
)"""
_WITH_METRICS = (
    f"WITH {_EXAMPLES_CTE}, {metrics_ctes('examples', 'run_id, split_name')}"
)

CONFUSION_MATRIX = f"""{_WITH_METRICS}
SELECT run_id, split_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n
FROM measured
"""

CLASSIFICATION_METRICS = f"""{_WITH_METRICS}
SELECT run_id, split_name, n_positive + n_negative AS n, precision, recall, f1 FROM measured
"""

ROC_CURVE = f"""{_WITH_METRICS}, points AS (
    SELECT run_id, split_name, hits, false_alarms, probability, n_positive, n_negative FROM cutoffs
    WINDOW falling AS (PARTITION BY run_id, split_name ORDER BY probability DESC)
    QUALIFY coalesce(2 * hits <> lag(hits) OVER falling + lead(hits) OVER falling
        OR 2 * false_alarms <> lag(false_alarms) OVER falling + lead(false_alarms) OVER falling,
        true)
    UNION ALL SELECT run_id, split_name, 0, 0, NULL, n_positive, n_negative FROM measured
)
SELECT run_id, split_name, hits AS tp, false_alarms AS fp, probability AS cutoff,
       hits / nullif(n_positive, 0) AS tpr, false_alarms / nullif(n_negative, 0) AS fpr
FROM points
"""

PR_CURVE = f"""{_WITH_METRICS}
SELECT run_id, split_name, hits + false_alarms AS n_flagged, probability AS cutoff,
       hits / n_flagged AS precision, hits / nullif(n_positive, 0) AS recall
FROM cutoffs
UNION ALL SELECT run_id, split_name, 0, NULL, 1, 0 FROM measured
"""

RANKING_METRICS = f"""{_WITH_METRICS}
SELECT run_id, split_name, n_positive, n_negative, roc_auc, avg_precision FROM measured
"""

SWEEP_WINNERS = f"""{_WITH_METRICS}, winners AS (
    SELECT sweep_id, run_id, label_threshold, recall AS val_recall
    FROM training_runs JOIN measured USING (run_id) WHERE split_name = 'validation' AND recall > 0
    QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY recall DESC, sweep_pos, run_id) = 1
)
SELECT winners.*, recall AS test_recall, precision AS test_precision, f1 AS test_f1,
       roc_auc AS test_roc_auc, avg_precision AS test_avg_precision
FROM winners LEFT JOIN (FROM measured WHERE split_name = 'test') USING (run_id)
"""

TUNED_CUTOFFS = f"""{_WITH_METRICS}, chosen AS (
    SELECT run_id, probability AS cutoff, 2 * hits / (hits + false_alarms + n_positive) AS val_f1
    FROM cutoffs WHERE split_name = 'validation' AND n_positive > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, probability DESC) = 1
), applied AS (
    SELECT chosen.*, label, (probability >= cutoff)::INT AS prediction
    FROM chosen LEFT JOIN (FROM examples WHERE split_name = 'test') USING (run_id)
)
SELECT run_id, cutoff, val_f1, precision AS test_precision, recall AS test_recall, f1 AS test_f1
FROM (SELECT *, {RATES} FROM (SELECT run_id, cutoff, val_f1, {OUTCOME_COUNTS} FROM applied GROUP BY ALL))
"""

CALIBRATION_BINS = f"""
WITH {_EXAMPLES_CTE}
SELECT run_id, split_name, least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS toxic_share,
       avg((probability - label) ^ 2) AS brier
FROM examples GROUP BY ALL
"""
