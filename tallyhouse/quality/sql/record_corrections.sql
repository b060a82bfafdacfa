WITH records AS (
    SELECT 'app_events' AS entity, batch_id, line_no, to_json(r) AS record FROM valid_events r
    UNION ALL SELECT 'users_workspaces', batch_id, line_no, to_json(r) FROM valid_users r
    UNION ALL SELECT 'subscriptions', batch_id, line_no, to_json(r) FROM valid_subscriptions r
    UNION ALL SELECT 'experiments', batch_id, line_no, to_json(r) FROM valid_assignments r
    UNION ALL SELECT 'support_feedback', batch_id, line_no, to_json(r) FROM valid_tickets r
), versions AS (
    SELECT entity, key_1, key_2, batch_id, arg_min(record, line_no) AS record
    FROM records JOIN raw_keys USING (entity, batch_id, line_no) GROUP BY ALL
), steps AS (
    SELECT
        *, lag(record) OVER w AS previous, lag(batch_id) OVER w AS previous_batch_id,
        lead(batch_id) OVER w IS NULL AS is_current
    FROM versions WINDOW w AS (PARTITION BY entity, key_1, key_2 ORDER BY batch_id)
)
SELECT
    entity, key_1, key_2, batch_id, previous_batch_id,
    string_agg(column_name, ',' ORDER BY place) AS changed_columns, is_current
FROM steps JOIN column_rules USING (entity)
WHERE previous IS NOT NULL AND (record ->> column_name) IS DISTINCT FROM (previous ->> column_name)
GROUP BY ALL
