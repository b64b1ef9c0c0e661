"""Reference implementations for tests, covering the corpus queries expressible in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT *, sha256(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
      FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
               AS shingle
    FROM (SELECT doc_id, {_WORDS} AS w FROM lowered) WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       if(n IS NULL, doc_id, min(doc_id) OVER (PARTITION BY text)) AS copy_of
FROM documents
JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
"""
