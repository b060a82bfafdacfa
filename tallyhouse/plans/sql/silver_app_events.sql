SELECT * EXCLUDE (batch_id, line_no), batch_id AS _batch_id
FROM valid_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, line_no) = 1
