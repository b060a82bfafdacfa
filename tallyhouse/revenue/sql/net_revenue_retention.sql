WITH payers AS (
    SELECT
        strftime(metric_date, '%Y-%m') AS revenue_month, workspace_id, paid,
        min(strftime(metric_date, '%Y-%m')) OVER (PARTITION BY workspace_id) AS cohort_month
    FROM daily_subscriptions
    WHERE paid > 0 AND metric_date IN (last_day(metric_date), (SELECT max(metric_date) FROM daily_subscriptions))
), cells AS (
    SELECT
        cohort_month, revenue_month, count(DISTINCT workspace_id) AS paid_workspaces,
        coalesce(sum(paid), 0)::BIGINT AS monthly_recurring_revenue
    FROM (SELECT DISTINCT cohort_month FROM payers)
    JOIN revenue_movements ON revenue_month >= cohort_month
    LEFT JOIN payers USING (cohort_month, revenue_month)
    GROUP BY ALL
)
SELECT * EXCLUDE (opening), ((20000 * monthly_recurring_revenue + opening) // (2 * opening)) / 10000 AS net_retention
FROM (
    SELECT *, first(monthly_recurring_revenue) OVER (PARTITION BY cohort_month ORDER BY revenue_month) AS opening
    FROM cells
)
