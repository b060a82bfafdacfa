WITH earlier AS (
    SELECT ticket_id, [
        trim(regexp_replace(feedback_text, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')),
        priority, product_area, resolution_status
    ] AS asked
    FROM valid_tickets WHERE batch_id < '2026-03-01'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY batch_id DESC, line_no) = 1
)
SELECT
    ticket_id,
    CASE
        WHEN asked IS NULL THEN 'new'
        WHEN asked = [feedback_text, priority, product_area, resolution_status] THEN 'reused'
        ELSE 'reclassified'
    END AS action,
    feedback_hash, topic, sentiment, severity_hint, confidence, summary
FROM silver_support_feedback JOIN enrich_feedback USING (ticket_id) LEFT JOIN earlier USING (ticket_id)
