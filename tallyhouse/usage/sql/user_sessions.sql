SELECT
    user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    first(event_name ORDER BY event_ts, event_id) AS entry_event,
    last(event_name ORDER BY event_ts, event_id) AS exit_event,
    count(*) AS event_count, count(*) FILTER (event_name = 'publish') AS publish_events,
    count(DISTINCT project_id) AS projects
FROM session_events GROUP BY user_id, session_no
