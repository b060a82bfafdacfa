-- Every value of every raw row, as written and trimmed.
WITH cells AS (
    SELECT 'app_events' AS entity, * FROM app_events
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (* EXCLUDE (batch_id, line_no)))
    UNION ALL SELECT 'users_workspaces', * FROM users_workspaces
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (* EXCLUDE (batch_id, line_no)))
    UNION ALL SELECT 'subscriptions', * FROM subscriptions
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (* EXCLUDE (batch_id, line_no)))
    UNION ALL SELECT 'experiments', * FROM experiments
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (* EXCLUDE (batch_id, line_no)))
    UNION ALL SELECT 'support_feedback', * FROM support_feedback
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (* EXCLUDE (batch_id, line_no)))
)
SELECT *, regexp_replace(
    coalesce(written, ''), '^[\p{Z}\x09-\x0D\x1C-\x1F\x85]+|[\p{Z}\x09-\x0D\x1C-\x1F\x85]+$', '', 'g'
) AS trimmed
FROM cells
