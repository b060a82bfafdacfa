WITH counted AS (
    SELECT
        strftime(event_ts, '%Y-%m') AS activity_month, event_name, workspace_id,
        count(*) AS event_count, count(DISTINCT user_id) AS unique_users
    FROM silver_app_events GROUP BY ALL
)
SELECT
    activity_month, event_name, (row_number() OVER (w ORDER BY event_count DESC, workspace_id))::INTEGER AS place,
    workspace_id, event_count, unique_users, event_count / sum(event_count) OVER w AS event_share
FROM counted WINDOW w AS (PARTITION BY activity_month, event_name)
QUALIFY place <= 10
