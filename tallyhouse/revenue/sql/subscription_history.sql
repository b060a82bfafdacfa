WITH versions AS (
    SELECT * FROM valid_subscriptions
    QUALIFY row_number() OVER (PARTITION BY subscription_id, batch_id ORDER BY line_no) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY batch_id) - row_number() OVER (
        PARTITION BY subscription_id, workspace_id, plan_tier, status, seats, monthly_recurring_revenue
        ORDER BY batch_id
    ) AS run
    FROM versions
)
SELECT
    subscription_id, min(batch_id) AS from_batch_id,
    lead(min(batch_id)) OVER (PARTITION BY subscription_id ORDER BY min(batch_id)) AS to_batch_id,
    workspace_id, plan_tier, status, seats, monthly_recurring_revenue, count(*) AS versions
FROM numbered
GROUP BY subscription_id, workspace_id, plan_tier, status, seats, monthly_recurring_revenue, run
