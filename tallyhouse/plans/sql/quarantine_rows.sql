WITH reasons AS (
    SELECT entity, batch_id, line_no, string_agg(
        rule_name || ':' || column_name || if(trimmed = '', '', '=' || trimmed), ';'
        ORDER BY rule_name <> 'missing_required', rule_name, if(rule_name = 'invalid_enum', list_place, place)
    ) AS _validation_errors
    FROM (SELECT DISTINCT * FROM broken_rules) GROUP BY ALL
), emails AS (
    SELECT DISTINCT 'users_workspaces' AS entity, batch_id, line_no, email FROM sanitize_users
)
SELECT entity, key_1, key_2, batch_id, line_no, _validation_errors, email
FROM raw_keys JOIN reasons USING (entity, batch_id, line_no) LEFT JOIN emails USING (entity, batch_id, line_no)
