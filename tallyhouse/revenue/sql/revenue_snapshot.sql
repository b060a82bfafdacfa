SELECT
    count(DISTINCT workspace_id) AS paid_workspaces,
    coalesce(sum(monthly_recurring_revenue), 0)::BIGINT AS monthly_recurring_revenue
FROM silver_subscriptions s WHERE status = 'active' AND s.monthly_recurring_revenue > 0
