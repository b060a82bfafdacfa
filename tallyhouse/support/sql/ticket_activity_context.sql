WITH gathered AS (
    SELECT
        ticket_id,
        max({'ts': event_ts, 'id': event_id, 'name': event_name}) FILTER (e.user_id = t.user_id) AS latest,
        count(*) FILTER (event_ts > created_at - INTERVAL 24 HOUR AND e.user_id = t.user_id) AS user_events_24h,
        count(*) FILTER (event_ts > created_at - INTERVAL 24 HOUR) AS workspace_events_24h
    FROM silver_support_feedback t
    LEFT JOIN silver_app_events e ON e.workspace_id = t.workspace_id AND event_ts <= created_at
    GROUP BY ticket_id
)
SELECT
    ticket_id, latest.id AS last_event_id, latest.name AS last_event_name, latest.ts AS last_event_ts,
    user_events_24h, workspace_events_24h
FROM gathered
