SELECT * EXCLUDE (batch_id, line_no), batch_id AS _batch_id
FROM valid_assignments
QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY batch_id DESC, line_no) = 1
