SELECT
    *,
    (SELECT paid_workspaces FROM revenue_snapshot) AS paid_workspaces,
    (SELECT monthly_recurring_revenue FROM revenue_snapshot) AS monthly_recurring_revenue
FROM daily_activity
