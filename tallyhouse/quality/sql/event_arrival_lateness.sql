WITH firsts AS (
    SELECT *, TRY_CAST(regexp_extract(batch_id, '^\d{4}-\d\d-\d\d') AS DATE) AS dropped
    FROM valid_events WHERE dropped IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, line_no) = 1
), histogram AS (
    SELECT
        batch_id, (dropped - event_ts::DATE)::INTEGER AS days_late,
        count(*) AS event_count, count(DISTINCT workspace_id) AS workspaces
    FROM firsts GROUP BY ALL
)
SELECT *, sum(event_count) OVER (w ORDER BY days_late) / sum(event_count) OVER w AS cumulative_share
FROM histogram WINDOW w AS (PARTITION BY batch_id)
