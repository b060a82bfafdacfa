SELECT
    a.experiment_id, a.user_id, variant, assigned_at,
    (count(*) FILTER (event_name = 'generate_asset') > 0)::INTEGER AS generated_after_assignment,
    (count(*) FILTER (event_name = 'publish') > 0)::INTEGER AS published_after_assignment,
    min(event_ts) FILTER (event_name = 'publish') AS first_publish_ts
FROM silver_experiments a
LEFT JOIN silver_app_events e ON (e.user_id, e.workspace_id) = (a.user_id, a.workspace_id) AND event_ts >= assigned_at
GROUP BY ALL
