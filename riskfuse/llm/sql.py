"""Brute-force DuckDB reference queries that the tests compare against the deduplication jobs."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = max(doc_id) OVER alike AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW alike AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(list) - 3, least(len(list), 1))), lambda i: array_to_string(list[i + 1:i + 4], ' ')
    )) AS shingle
    FROM words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS overlap
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM shared JOIN sizes one ON one.doc_id = src JOIN sizes other ON other.doc_id = dst
    WHERE 100 * overlap >= 85 * (one.n_shingles + other.n_shingles - overlap)
), degrees AS (
    SELECT src AS doc_id, count(*) AS partners FROM links WHERE src != dst GROUP BY src
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS group_size, coalesce(partners, 0) AS n_links
FROM sizes JOIN reach USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""
