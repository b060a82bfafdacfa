WITH month_ends AS (
    SELECT date_trunc('month', metric_date) AS period, max(metric_date) AS metric_date
    FROM daily_subscriptions GROUP BY 1
), closing AS (
    SELECT period, workspace_id, sum(paid) AS paid
    FROM month_ends JOIN daily_subscriptions USING (metric_date) GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(period) FROM month_ends)) AS period, workspace_id
    FROM (SELECT DISTINCT workspace_id FROM closing)
), steps AS (
    SELECT
        period, coalesce(paid, 0) AS now, coalesce(lag(paid) OVER w, 0) AS was,
        coalesce(max(paid) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS peak
    FROM grid LEFT JOIN closing USING (period, workspace_id)
    WINDOW w AS (PARTITION BY workspace_id ORDER BY period)
)
SELECT
    strftime(period, '%Y-%m') AS revenue_month,
    sum(was)::BIGINT AS opening_revenue,
    sum(if(peak = 0, now, 0))::BIGINT AS new_revenue,
    sum(if(was = 0 AND peak > 0, now, 0))::BIGINT AS returning_revenue,
    sum(if(was > 0 AND now > was, now - was, 0))::BIGINT AS expansion_revenue,
    sum(if(now > 0 AND now < was, was - now, 0))::BIGINT AS contraction_revenue,
    sum(if(now = 0, was, 0))::BIGINT AS churned_revenue,
    sum(now)::BIGINT AS closing_revenue
FROM steps GROUP BY ALL
