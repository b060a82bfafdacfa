WITH workspaces AS (
    SELECT
        workspace_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
        list(DISTINCT 12 * year(event_ts) + month(event_ts)) AS months
    FROM silver_app_events GROUP BY ALL
)
SELECT
    workspace_id, first_event_ts,
    strftime(first_event_ts, '%Y-%m') AS cohort_month, strftime(last_event_ts, '%Y-%m') AS last_active_month,
    len(months) AS active_months,
    list_max([list_min([n FOR n IN range(len(months) + 1) IF NOT list_contains(months, m + n)]) FOR m IN months])
        AS longest_streak
FROM workspaces
