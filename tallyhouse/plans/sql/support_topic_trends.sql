SELECT
    created_at::DATE AS feedback_date, topic, count(*) AS ticket_count,
    count(*) FILTER (sentiment = 'negative') AS negative_ticket_count, round(avg(confidence), 4) AS avg_confidence
FROM silver_support_feedback JOIN enrich_feedback USING (ticket_id)
GROUP BY ALL
