"""DuckDB equivalents of the corpus queries that can be fully expressed in plain SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (equal ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY normalised)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) < 1000, page_id, max(page_id) OVER equal) AS original
    FROM payloads
    WINDOW equal AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
"""
