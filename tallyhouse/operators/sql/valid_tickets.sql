-- Every copy of every valid ticket row, typed, with its texts as written. Times are in UTC.
SELECT
    ticket_id, TRY_CAST(regexp_extract(created_at, '[!-~]+') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    user_id, workspace_id, regexp_extract(product_area, '\w+') AS product_area,
    regexp_extract(priority, '\w+') AS priority, regexp_extract(resolution_status, '\w+') AS resolution_status,
    feedback_text,
    CASE WHEN regexp_matches(user_comment, '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]') THEN user_comment END AS user_comment,
    batch_id, line_no
FROM support_feedback
ANTI JOIN (SELECT * FROM broken_rules WHERE entity = 'support_feedback') USING (batch_id, line_no)
