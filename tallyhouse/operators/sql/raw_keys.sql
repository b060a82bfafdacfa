-- The key of every raw row.
SELECT 'app_events' AS entity, event_id AS key_1, '' AS key_2, batch_id, line_no FROM app_events
UNION ALL SELECT 'users_workspaces', user_id, '', batch_id, line_no FROM users_workspaces
UNION ALL SELECT 'subscriptions', subscription_id, '', batch_id, line_no FROM subscriptions
UNION ALL SELECT 'experiments', experiment_id, user_id, batch_id, line_no FROM experiments
UNION ALL SELECT 'support_feedback', ticket_id, '', batch_id, line_no FROM support_feedback
