"""Brute-force DuckDB reference implementations of two queries, used in tests."""

NEAREST_SIGN_CODES_SQL = """
WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings
    WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbor_id,
        len([p FOR p IN list_zip(q.bits, n.bits) IF (p[1] IS TRUE) != (p[2] IS TRUE)]) AS distance
    FROM signs q, signs n
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
    neighbor_id, distance::INT AS distance
FROM distances
QUALIFY rank <= 10
"""

SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([
            array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
        ]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id)
GROUP BY ALL
"""
