SELECT
    event_ts::DATE AS metric_date,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT workspace_id) AS active_workspaces,
    count(*) FILTER (event_name = 'publish') AS publish_events
FROM silver_app_events GROUP BY ALL
