"""Reference queries in DuckDB's dialect for results that can be expressed in SQL. Not designed to scale."""

COMMON_LINE_REMOVAL = r"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common FROM keyed
)
SELECT
    doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
