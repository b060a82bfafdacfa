SELECT DISTINCT a.experiment_id, variant, user_id, assigned_at, event_id, event_ts
FROM valid_assignments a JOIN valid_events USING (user_id, workspace_id)
WHERE event_name = 'publish' AND event_ts >= assigned_at AND event_ts < assigned_at + INTERVAL 7 DAY
