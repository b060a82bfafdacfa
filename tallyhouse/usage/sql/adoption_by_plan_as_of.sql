WITH plans AS (
    SELECT
        metric_date, workspace_id,
        arg_min(plan_tier, list_position(['enterprise', 'professional', 'starter', 'trial'], plan_tier)) AS tier
    FROM daily_subscriptions WHERE status = 'active' GROUP BY ALL
), dated AS (
    SELECT *, least(event_ts::DATE, (SELECT max(metric_date) FROM daily_subscriptions)) AS metric_date
    FROM silver_app_events
)
SELECT
    strftime(event_ts, '%Y-%m') AS activity_month, coalesce(tier, 'none') AS plan_tier, event_name,
    count(*) AS event_count, count(DISTINCT user_id) AS unique_users, count(DISTINCT workspace_id) AS unique_workspaces
FROM dated LEFT JOIN plans USING (metric_date, workspace_id)
GROUP BY ALL
