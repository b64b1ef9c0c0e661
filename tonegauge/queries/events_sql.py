"""DuckDB SQL batch queries over the event log and the online store."""

from tonegauge.queries.common_sql import (
    REQUESTS_CTE,
    UPPERCASE_COUNT,
    DECODED_CTE,
    ONLINE_FEATURES,
    STORE_CTE,
    count_matches,
)

PUBLISHED_MEMBERS = f"""
WITH {REQUESTS_CTE}
SELECT coalesce(comment_id, sha256('request:' || request_id)) AS id, user_id, message,
       strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d %H:%M:%S') AS ts
FROM calls
"""

REJECTED_RECORDS = f"""
WITH {DECODED_CTE} SELECT seq, reason, payload FROM decoded WHERE reason IS NOT NULL
"""

EXPORTED_FIELDS = f"""
WITH {STORE_CTE}
SELECT 'comment:' || id AS store_key,
       unnest(['comment_text', 'comment_length', 'uppercase_ratio', 'exclamation_count',
               'toxic_word_count']) AS field_name,
       unnest([comment_text]) AS text_value,
       unnest([NULL, comment_length, uppercase_ratio, exclamation_count, toxic_word_count])
           AS number_value
FROM (SELECT id, {ONLINE_FEATURES} FROM store)
"""

LOOKED_UP_TEXTS = f"""
WITH {REQUESTS_CTE}, {STORE_CTE}
SELECT request_id, comment_id, store.message AS comment_text, id IS NOT NULL AS found
FROM calls LEFT JOIN store ON id = comment_id
"""

ID_COLLISIONS = """
SELECT id, count(*) AS n_events, count(DISTINCT message) AS n_messages,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (message <> previous) AS n_overwrites
FROM (SELECT *, lag(message) OVER (PARTITION BY id ORDER BY seq) AS previous
      FROM comment_events WHERE id IS NOT NULL AND message IS NOT NULL)
GROUP BY id HAVING n_messages > 1
"""

LATE_EVENTS = """
SELECT *, (epoch_us(newest_ts) - epoch_us(ts)) // 1000 AS behind_ms
FROM (SELECT seq, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS newest_ts
      FROM comment_events WHERE ts IS NOT NULL)
WHERE epoch_us(newest_ts) - epoch_us(ts) > 5000000
"""

UPPERCASE_PARITY_GAPS = f"""
SELECT seq, plain / length(message) AS batch_ratio, every / length(message) AS stream_ratio,
       every - plain AS extra_capitals
FROM (SELECT *, {count_matches("message", "[A-Z]")} AS plain, {UPPERCASE_COUNT} AS every FROM comment_events)
WHERE every <> plain
"""
