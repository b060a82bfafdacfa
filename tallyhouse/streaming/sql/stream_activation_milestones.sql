SELECT
    workspace_id,
    min(event_ts) FILTER (event_name = 'signup') AS signup_at,
    min(event_ts) FILTER (event_name = 'create_project') AS created_project_at,
    min(event_ts) FILTER (event_name = 'upload_asset') AS uploaded_asset_at,
    min(event_ts) FILTER (event_name = 'generate_asset') AS generated_asset_at,
    min(event_ts) FILTER (event_name = 'publish') AS published_at,
    (count(DISTINCT event_name) FILTER (event_name NOT IN ('login', 'invite_collaborator')))::INTEGER AS stages_reached
FROM valid_events GROUP BY ALL
