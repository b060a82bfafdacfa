SELECT
    a.experiment_id, experiment_name, variant,
    count(DISTINCT a.user_id) AS assigned_users,
    count(DISTINCT a.user_id) FILTER (event_name = 'generate_asset') AS generated_users,
    count(DISTINCT a.user_id) FILTER (event_name = 'publish') AS published_users,
    ((20000 * published_users + assigned_users) // (2 * assigned_users)) / 10000 AS publish_conversion_rate
FROM silver_experiments a LEFT JOIN silver_app_events e ON e.user_id = a.user_id AND event_ts >= assigned_at
GROUP BY a.experiment_id, experiment_name, variant
