SELECT
    date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
    event_name, count(DISTINCT event_id) AS event_count
FROM valid_events GROUP BY ALL
