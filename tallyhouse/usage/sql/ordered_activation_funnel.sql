WITH RECURSIVE reached (workspace_id, signup_week, stage, reached_at) AS (
    SELECT workspace_id, date_trunc('week', min(event_ts))::DATE, 1, min(event_ts)
    FROM silver_app_events WHERE event_name = 'signup' GROUP BY workspace_id
    UNION ALL
    SELECT workspace_id, signup_week, stage + 1, min(event_ts)
    FROM reached JOIN silver_app_events USING (workspace_id)
    WHERE event_ts >= reached_at AND event_name = ['create_project', 'upload_asset', 'generate_asset', 'publish'][stage]
    GROUP BY workspace_id, signup_week, stage
)
SELECT
    signup_week,
    count(*) FILTER (stage = 1) AS signup_workspaces,
    count(*) FILTER (stage = 2) AS created_project_workspaces,
    count(*) FILTER (stage = 3) AS uploaded_asset_workspaces,
    count(*) FILTER (stage = 4) AS generated_asset_workspaces,
    count(*) FILTER (stage = 5) AS published_workspaces
FROM reached GROUP BY ALL
