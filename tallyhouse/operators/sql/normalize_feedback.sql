WITH cleaned AS (
    SELECT
        batch_id, line_no, ticket_id,
        trim(regexp_replace(coalesce(feedback_text, ''), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS feedback_text,
        trim(regexp_replace(coalesce(user_comment, ''), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')) AS user_comment
    FROM support_feedback
)
SELECT *, left(sha256(feedback_text), 16) AS feedback_hash FROM cleaned
