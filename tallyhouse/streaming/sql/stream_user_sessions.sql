WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 1800 SECOND AS opens
    FROM valid_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(DISTINCT event_id) AS event_count
FROM numbered GROUP BY user_id, session_no
