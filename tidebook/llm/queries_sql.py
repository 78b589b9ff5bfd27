"""DuckDB reference queries used to test the corpus jobs that have exact expected results."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

REPEAT_REMOVAL = """
WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
repeated AS (
    SELECT doc_id, start FROM (SELECT *, unnest(range(n_bytes - 99)) AS start FROM texts)
    WINDOW alike AS (PARTITION BY bytes[start + 1 : start + 100] ORDER BY doc_id, start)
    QUALIFY row_number() OVER alike > 1
),
gaps AS (
    SELECT doc_id, lag(start + 100, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start,
           start AS gap_end
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
)
SELECT doc_id, n_bytes, (n_bytes - sum(gap_end - gap_start))::BIGINT AS n_removed,
       count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(hex(bytes[gap_start + 1 : gap_end]), '' ORDER BY gap_start)))
           AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
WHERE gap_start < gap_end OR gap_start IN (0, n_bytes) GROUP BY doc_id, n_bytes
"""
