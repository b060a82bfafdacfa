WITH workspaces AS (
    SELECT list(DISTINCT strftime(event_ts, '%Y-%m')) AS months FROM silver_app_events GROUP BY workspace_id
), members AS (
    SELECT months, list_min(months) AS cohort_month, count(*) OVER (PARTITION BY list_min(months)) AS cohort_size
    FROM workspaces
)
SELECT
    cohort_month, activity_month, count(*) AS retained_workspaces, cohort_size,
    ((20000 * count(*) + cohort_size) // (2 * cohort_size)) / 10000 AS retention_rate
FROM (SELECT *, unnest(months) AS activity_month FROM members)
GROUP BY cohort_month, activity_month, cohort_size
