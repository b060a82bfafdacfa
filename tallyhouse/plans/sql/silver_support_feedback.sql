SELECT
    t.ticket_id, created_at, user_id, workspace_id, product_area, priority, resolution_status,
    cleaned.feedback_text, cleaned.user_comment, feedback_hash, batch_id AS _batch_id
FROM valid_tickets t JOIN normalize_feedback cleaned USING (batch_id, line_no)
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY batch_id DESC, line_no) = 1
