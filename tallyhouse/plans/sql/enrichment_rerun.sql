SELECT
    feedback_date, topic,
    CASE
        WHEN before.ticket_count IS NULL THEN 'inserted'
        WHEN now.ticket_count IS NULL THEN 'removed'
        WHEN before = now THEN 'unchanged'
        ELSE 'updated'
    END AS change,
    coalesce(before.ticket_count, 0) AS old_ticket_count,
    coalesce(before.negative_ticket_count, 0) AS old_negative_ticket_count,
    before.avg_confidence AS old_avg_confidence,
    coalesce(now.ticket_count, 0) AS ticket_count,
    coalesce(now.negative_ticket_count, 0) AS negative_ticket_count,
    now.avg_confidence
FROM provider_topic_trends AS before FULL JOIN support_topic_trends AS now USING (feedback_date, topic)
