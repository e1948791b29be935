"""DuckDB reference queries for some of the jobs, written for clarity rather than performance."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

SUBSTRING_DEDUP_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([array_to_string(words[i + 1:i + 13], ' ') FOR i IN range(len(words))]) AS passage
    FROM worded
), judged AS (
    SELECT *, place + 13 <= size AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM placed
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
