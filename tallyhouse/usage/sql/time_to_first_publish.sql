WITH signups AS (
    SELECT user_id, min(event_ts) AS started FROM silver_app_events WHERE event_name = 'signup' GROUP BY ALL
), waits AS (
    SELECT s.user_id, started, (epoch_us(min(event_ts)) - epoch_us(started)) // 1000000 AS wait
    FROM signups s
    LEFT JOIN silver_app_events e ON e.user_id = s.user_id AND event_name = 'publish' AND event_ts >= started
    GROUP BY s.user_id, started
)
SELECT
    strftime(started, '%Y-%m') AS signup_month,
    coalesce(acquisition_channel, 'unknown') AS acquisition_channel,
    count(*) AS signed_up_users,
    count(wait) AS published_users,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits LEFT JOIN silver_users_workspaces USING (user_id)
GROUP BY 1, 2
