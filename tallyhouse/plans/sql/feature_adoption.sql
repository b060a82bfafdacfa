SELECT
    event_ts::DATE AS metric_date, event_name,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT workspace_id) AS unique_workspaces, count(*) AS event_count
FROM silver_app_events GROUP BY ALL
