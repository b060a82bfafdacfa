WITH flagged AS (
    SELECT *, monthly_recurring_revenue AS revenue, status = 'active' AND revenue > 0 AS pays FROM silver_subscriptions
)
SELECT
    coalesce(plan_tier, 'ALL') AS plan_tier,
    count(*) AS subscription_count,
    count(DISTINCT workspace_id) FILTER (pays) AS paid_workspaces,
    coalesce(sum(seats) FILTER (pays), 0)::BIGINT AS paid_seats,
    coalesce(sum(revenue) FILTER (pays), 0)::BIGINT AS monthly_recurring_revenue,
    coalesce(sum(revenue) FILTER (status = 'past_due' AND revenue > 0), 0)::BIGINT AS past_due_revenue
FROM flagged GROUP BY ROLLUP (flagged.plan_tier)
