WITH active AS (SELECT DISTINCT event_ts::DATE AS active_on, user_id FROM silver_app_events)
SELECT
    metric_date,
    count(DISTINCT user_id) FILTER (active_on = metric_date) AS active_users_1d,
    count(DISTINCT user_id) FILTER (active_on > metric_date - 7) AS active_users_7d,
    count(DISTINCT user_id) AS active_users_28d,
    active_users_1d / active_users_28d AS stickiness
FROM daily_activity JOIN active ON active_on BETWEEN metric_date - 27 AND metric_date
GROUP BY metric_date
