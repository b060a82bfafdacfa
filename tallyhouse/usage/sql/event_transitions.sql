WITH moves AS (
    SELECT
        user_id, lag(event_name, 1, 'start') OVER w AS from_event, event_name AS to_event,
        (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w)) / 1e6 AS gap
    FROM session_events WINDOW w AS (PARTITION BY user_id, session_no ORDER BY event_ts, event_id)
    UNION ALL SELECT user_id, exit_event, 'end', NULL FROM user_sessions
)
SELECT
    from_event, to_event, count(*) AS transitions, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability, avg(gap) AS mean_gap_seconds
FROM moves GROUP BY from_event, to_event
