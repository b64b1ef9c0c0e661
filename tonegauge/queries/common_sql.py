"""Shared DuckDB SQL fragments. Each ``*_CTE`` constant holds one or more CTE definitions."""

from tonegauge.schemas import SCORES
from tonegauge.sources.csv_files import NULL_MARKERS

SCORE_LIST = ", ".join(SCORES)
SCORES_DESC = ", ".join(f"{name} DESC" for name in SCORES)
HAS_VALID_SCORES = " AND ".join(
    f"coalesce({name} >= 0 AND NOT isnan({name}), false)" for name in SCORES
)
RATES = """coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""
OUTCOME_COUNTS = """count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def interval_start(timestamp: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned interval containing a timestamp."""
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def terms(text: str) -> str:
    """Return SQL that tokenizes ``text`` into a list of terms."""
    stripped = rf"regexp_replace(lower({text}), '[[:punct:]\p{{Nd}}]', '', 'g')"
    return rf"regexp_extract_all({stripped}, '[\p{{L}}\p{{N}}]{{2,}}')"


def count_matches(text: str, pattern: str) -> str:
    """Return SQL that counts the regex matches of ``pattern`` in ``text``."""
    return f"len(regexp_extract_all({text}, '{pattern}'))::INT"


def gold_features(text: str) -> str:
    """Return the SQL select list for the four gold features."""
    return f"""length({text})::INT AS comment_length,
    len(string_split({text}, ' '))::INT AS word_count,
    {count_matches(text, "[A-Z]")} / greatest(length({text}), 1) AS uppercase_ratio,
    {count_matches(text, "!")} AS exclamation_count"""


UPPERCASE_COUNT = count_matches("message", r"\p{Lu}")
ONLINE_FEATURES = f"""message AS comment_text, length(message)::INT AS comment_length,
    {UPPERCASE_COUNT} / greatest(length(message), 1) AS uppercase_ratio,
    {count_matches("message", "!")} AS exclamation_count,
    contains(lower(message), 'stupid')::INT AS toxic_word_count"""

CORPUS_CTE = f"""corpus AS (
    SELECT sha256(comment_text) AS comment_id, comment_text,
           {", ".join(f"max({name}) AS {name}" for name in SCORES)},
           (max(toxicity) >= 0.5)::INT AS label
    FROM raw_comments WHERE comment_text IS NOT NULL AND {HAS_VALID_SCORES} GROUP BY comment_text
)"""

LIVE_CTE = f"""live AS (
    SELECT *, {utc_date("arrived_at")} AS arrival_date FROM comment_events WHERE message IS NOT NULL
)"""

STORE_CTE = """store AS (
    SELECT id, arg_max(message, seq) AS message FROM comment_events
    WHERE id IS NOT NULL AND message IS NOT NULL GROUP BY id
)"""

REQUESTS_CTE = """calls AS (
    SELECT DISTINCT *, coalesce(max_wait, 10)::BIGINT AS wait,
           coalesce(wait > 0 AND latency_ms <= wait * 1000, false) AS succeeded
    FROM api_requests
)"""

CSV_FIELDS = f"""[CASE WHEN v IN ({", ".join(map(repr, NULL_MARKERS))}) THEN NULL ELSE v END
    FOR v IN [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
              FOR x IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]]"""

TEXTS_HASH = """md5(count(comment_text) || ':'
    || coalesce(sum(('0x' || md5(comment_text)[:15])::BIGINT), 0))[:8]"""

DELIVERED_CTE = f"""csv_fields AS (
    SELECT load_date, {CSV_FIELDS} AS f FROM csv_records
), delivered AS (
    SELECT load_date, try_cast(f[1] AS BIGINT) AS row_id, f[2] AS comment_text,
           {", ".join(f"try_cast(f[{i}] AS DOUBLE) AS {name}" for i, name in enumerate(SCORES, 3))},
           try_cast(f[10] AS BIGINT) AS annotator_count
    FROM csv_fields
)"""

DECODED_CTE = r"""objects AS (
    SELECT seq, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS o
    FROM topic_records
), decoded AS (
    SELECT seq, payload, o ->> '$.id' AS id, o ->> '$.user_id' AS user_id,
           o ->> '$.message' AS message,
           CASE WHEN regexp_full_match(
                    o ->> '$.ts', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
                THEN try_cast((o ->> '$.ts') || '+00' AS TIMESTAMPTZ) END AS ts,
           CASE WHEN o IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id'
                WHEN message IS NULL THEN 'no_message' WHEN ts IS NULL THEN 'bad_ts' END AS reason
    FROM objects
), accepted AS (
    SELECT seq, id, user_id, message, ts FROM decoded WHERE reason IS NULL
)"""

STAGES_CTE = """stages AS (
    SELECT stage, max(model_version) AS model_version
    FROM (SELECT model_version, arg_max(stage, change_id) AS stage FROM stage_changes GROUP BY 1)
    GROUP BY stage
)"""
PRODUCTION_VERSION_SQL = "SELECT model_version FROM stages WHERE stage = 'Production'"


def scoring_ctes(texts_sql: str, versions_sql: str = PRODUCTION_VERSION_SQL) -> str:
    """Build CTEs that score each distinct text with each model version.

    ``texts_sql`` must be a single-column query. The ``known`` CTE holds the TF-IDF weight of every
    in-vocabulary term, and the ``scored`` CTE has one row per text and version.
    """
    return f"""{STAGES_CTE}, texts AS (
    SELECT DISTINCT text FROM ({texts_sql}) t(text) WHERE text IS NOT NULL
), tokens AS (
    SELECT text, term, count(*) AS tf
    FROM (SELECT text, unnest({terms("text")}) AS term FROM texts) GROUP BY ALL
), known AS (
    SELECT text, model_version, term, tf, log_theta_1 - log_theta_0 AS log_ratio,
           tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY text, model_version)) AS weight
    FROM tokens JOIN model_terms USING (term) WHERE model_version IN ({versions_sql})
), scored AS (
    SELECT text, model_version, count(term)::INT AS n_known_terms,
           1 / (1 + exp(log_prior_0 - log_prior_1 - coalesce(sum(weight * log_ratio), 0)))
               AS probability,
           (probability > 0.5)::INT AS prediction
    FROM (SELECT text, unnest((SELECT list(v) FROM ({versions_sql}) t(v))) AS model_version FROM texts)
    JOIN model_versions USING (model_version)
    LEFT JOIN known USING (text, model_version)
    GROUP BY text, model_version, log_prior_0, log_prior_1
)"""


def metrics_ctes(examples: str, by: str) -> str:
    """Build CTEs ending in ``measured``, which has counts and five metrics per group of ``examples``."""
    return f"""ties AS (
    SELECT {by}, probability, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives
    FROM {examples} GROUP BY ALL
), cutoffs AS (
    SELECT *, (sum(positives) OVER falling)::BIGINT AS hits,
           (sum(negatives) OVER falling)::BIGINT AS false_alarms,
           (sum(positives) OVER (PARTITION BY {by}))::BIGINT AS n_positive,
           (sum(negatives) OVER (PARTITION BY {by}))::BIGINT AS n_negative
    FROM ties WINDOW falling AS (PARTITION BY {by} ORDER BY probability DESC)
), measured AS (
    SELECT *, {RATES}
    FROM (SELECT {by}, {OUTCOME_COUNTS} FROM {examples} GROUP BY ALL)
    JOIN (SELECT {by}, n_positive, n_negative,
                 sum(positives * (n_negative - false_alarms + negatives / 2))
                     / nullif(n_positive * n_negative, 0) AS roc_auc,
                 coalesce(sum(positives * hits / (hits + false_alarms)) / nullif(n_positive, 0), 0)
                     AS avg_precision
          FROM cutoffs GROUP BY {by}, n_positive, n_negative) USING ({by})
)"""
