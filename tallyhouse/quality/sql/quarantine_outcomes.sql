WITH accepted AS (
    SELECT entity, key_1, key_2, max(batch_id) AS last_valid
    FROM raw_keys ANTI JOIN quarantine_rows USING (entity, batch_id, line_no) GROUP BY ALL
), traced AS (
    SELECT entity, batch_id, last_valid, (
        regexp_matches(key_1, '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]')
        AND (entity <> 'experiments' OR regexp_matches(key_2, '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]'))
    ) IS TRUE AS has_key
    FROM quarantine_rows LEFT JOIN accepted USING (entity, key_1, key_2)
)
SELECT
    entity, batch_id, count(*) AS rejected_rows,
    count(*) FILTER (last_valid >= batch_id) AS repaired_rows,
    count(*) FILTER (last_valid < batch_id) AS stale_rows,
    count(*) FILTER (last_valid IS NULL AND has_key) AS missing_rows,
    count(*) FILTER (NOT has_key) AS keyless_rows
FROM traced GROUP BY ALL
