WITH workspaces AS (
    SELECT list(DISTINCT date_trunc('week', event_ts)::DATE) AS weeks FROM silver_app_events GROUP BY workspace_id
), calendar AS (
    SELECT unnest(generate_series(min(list_min(weeks)), max(list_max(weeks)), INTERVAL 7 DAY))::DATE AS week_start
    FROM workspaces
), states AS (
    SELECT
        week_start, list_contains(weeks, week_start) AS is_active, list_contains(weeks, week_start - 7) AS was_active,
        list_min(weeks) = week_start AS is_new
    FROM calendar JOIN workspaces ON list_min(weeks) <= week_start
)
SELECT
    week_start,
    count(*) FILTER (is_active) AS active_workspaces,
    count(*) FILTER (is_new) AS new_workspaces,
    count(*) FILTER (is_active AND was_active) AS retained_workspaces,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_workspaces,
    count(*) FILTER (was_active AND NOT is_active) AS lost_workspaces
FROM states GROUP BY ALL
