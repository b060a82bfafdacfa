SELECT
    metric_date,
    count(DISTINCT workspace_id) FILTER (paid > 0) AS paid_workspaces,
    sum(paid)::BIGINT AS monthly_recurring_revenue
FROM daily_subscriptions GROUP BY ALL
