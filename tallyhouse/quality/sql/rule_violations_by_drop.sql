WITH offences AS (
    SELECT entity, batch_id, rule_name, column_name, trimmed, count(*) AS times FROM broken_rules GROUP BY ALL
), sizes AS (
    SELECT entity, batch_id, count(*) AS size FROM raw_keys GROUP BY ALL
)
SELECT
    entity, batch_id, rule_name, column_name, sum(times)::BIGINT AS violations,
    sum(times) / max(size) AS violation_rate, first(trimmed ORDER BY times DESC, trimmed) AS top_value
FROM offences JOIN sizes USING (entity, batch_id)
GROUP BY ALL
