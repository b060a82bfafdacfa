WITH kept AS (
    SELECT 'app_events' AS feed, count(*) AS output_count FROM silver_app_events
    UNION ALL SELECT 'users_workspaces', count(*) FROM silver_users_workspaces
    UNION ALL SELECT 'subscriptions', count(*) FROM silver_subscriptions
    UNION ALL SELECT 'experiments', count(*) FROM silver_experiments
    UNION ALL SELECT 'support_feedback', count(*) FROM silver_support_feedback
), counted AS (
    SELECT
        'silver_' || feed AS step_name,
        (SELECT count(*) FROM raw_keys WHERE entity = feed) AS input_count,
        output_count,
        (SELECT count(*) FROM quarantine_rows WHERE entity = feed) AS quarantined_rows
    FROM kept
)
SELECT *, input_count - output_count - quarantined_rows AS superseded_rows FROM counted
