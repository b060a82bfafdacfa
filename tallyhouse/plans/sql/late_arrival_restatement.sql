WITH on_time AS (
    SELECT * FROM valid_events
    WHERE batch_id IS DISTINCT FROM (SELECT max(batch_id) FROM app_events WHERE ends_with(batch_id, '_late_arrivals'))
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, line_no) = 1
), first_published AS (
    SELECT
        event_ts::DATE AS metric_date, event_name,
        [count(DISTINCT user_id), count(DISTINCT workspace_id), count(*)] AS was
    FROM on_time GROUP BY 1, 2
)
SELECT
    metric_date, event_name,
    CASE WHEN was IS NULL THEN 'inserted' WHEN a.event_count IS NULL THEN 'removed' ELSE 'updated' END AS change,
    coalesce(was[1], 0) AS old_unique_users,
    coalesce(was[2], 0) AS old_unique_workspaces,
    coalesce(was[3], 0) AS old_event_count,
    coalesce(a.unique_users, 0) AS unique_users,
    coalesce(a.unique_workspaces, 0) AS unique_workspaces,
    coalesce(a.event_count, 0) AS event_count
FROM first_published FULL JOIN feature_adoption a USING (metric_date, event_name)
WHERE was IS DISTINCT FROM [a.unique_users, a.unique_workspaces, a.event_count]
