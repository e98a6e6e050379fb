"""DuckDB SQL equivalents of `hazecast.llm.queries`, where expressible, over views named after the input tables."""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
            if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

JACCARD_GROUPS = r"""
    WITH RECURSIVE sequences AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM sequences),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_five AS shingle FROM words
        WINDOW next_five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n - 4, 1)),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
              GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""
