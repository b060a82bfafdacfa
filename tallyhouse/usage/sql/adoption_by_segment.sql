WITH described AS (
    SELECT
        e.*, coalesce(region, 'unknown') AS area, coalesce(role, 'unknown') AS job,
        coalesce(is_enterprise::VARCHAR, 'unknown') AS flag
    FROM silver_app_events e LEFT JOIN silver_users_workspaces USING (user_id)
)
SELECT
    event_name, coalesce(area, 'ALL') AS region, coalesce(job, 'ALL') AS role, coalesce(flag, 'ALL') AS is_enterprise,
    count(*) AS event_count, count(DISTINCT user_id) AS unique_users, count(DISTINCT workspace_id) AS unique_workspaces,
    sum(coalesce(event_value, 0))::BIGINT AS total_value
FROM described GROUP BY event_name, CUBE (area, job, flag)
