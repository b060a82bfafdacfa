WITH seen AS (SELECT DISTINCT event_ts::DATE AS metric_date, event_name, workspace_id FROM silver_app_events)
SELECT
    metric_date,
    count(*) FILTER (event_name = 'signup') AS signup_workspaces,
    count(*) FILTER (event_name = 'create_project') AS created_project_workspaces,
    count(*) FILTER (event_name = 'upload_asset') AS uploaded_asset_workspaces,
    count(*) FILTER (event_name = 'generate_asset') AS generated_asset_workspaces,
    count(*) FILTER (event_name = 'publish') AS published_workspaces
FROM seen GROUP BY ALL
