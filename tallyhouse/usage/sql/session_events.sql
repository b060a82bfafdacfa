-- Current events with the number of their user's session.
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 1800 SECOND AS opens
    FROM silver_app_events
)
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no FROM marked
