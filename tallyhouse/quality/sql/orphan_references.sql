WITH facts AS (
    SELECT 'app_events' AS entity, user_id, workspace_id FROM silver_app_events
    UNION ALL SELECT 'experiments', user_id, workspace_id FROM silver_experiments
    UNION ALL SELECT 'support_feedback', user_id, workspace_id FROM silver_support_feedback
    UNION ALL SELECT 'subscriptions', NULL, workspace_id FROM silver_subscriptions
)
SELECT
    entity, 'user_id' AS column_name, user_id AS missing_id, count(*) AS row_count,
    EXISTS (SELECT * FROM users_workspaces u WHERE u.user_id = f.user_id) AS seen_in_bronze
FROM facts f ANTI JOIN silver_users_workspaces USING (user_id)
WHERE user_id IS NOT NULL GROUP BY entity, f.user_id
UNION ALL
SELECT
    entity, 'workspace_id', workspace_id, count(*),
    EXISTS (SELECT * FROM users_workspaces u WHERE u.workspace_id = f.workspace_id)
FROM facts f ANTI JOIN silver_users_workspaces USING (workspace_id)
GROUP BY entity, f.workspace_id
