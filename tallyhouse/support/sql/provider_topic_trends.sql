WITH sums AS (
    SELECT
        created_at::DATE AS feedback_date, topic, count(*) AS ticket_count,
        count(*) FILTER (sentiment = 'negative') AS negative_ticket_count,
        sum(confidence::VARCHAR::DECIMAL(28, 18)) AS total
    FROM provider_verdicts GROUP BY ALL
)
SELECT
    * EXCLUDE (total),
    sign(total) * ((floor(abs(total) * 20000)::BIGINT + ticket_count) // (2 * ticket_count)) / 10000 AS avg_confidence
FROM sums
