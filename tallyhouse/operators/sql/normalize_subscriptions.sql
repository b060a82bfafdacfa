WITH faults AS (
    SELECT batch_id, line_no, bool_or(column_name NOT IN ('plan_tier', 'status')) AS beyond_spelling
    FROM broken_rules WHERE entity = 'subscriptions' GROUP BY ALL
), spelled AS (
    SELECT
        batch_id, line_no,
        max(regexp_replace(lower(trimmed), '^pro$', 'professional')) FILTER (column_name = 'plan_tier') AS tier,
        max(regexp_replace(lower(trimmed), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'))
            FILTER (column_name = 'status') AS state
    FROM raw_cells WHERE entity = 'subscriptions' GROUP BY ALL
)
SELECT
    batch_id, line_no, subscription_id, tier AS plan_tier, state AS status,
    beyond_spelling IS NULL AS was_valid,
    beyond_spelling IS NOT TRUE AND tier IN ('starter', 'professional', 'enterprise', 'trial')
        AND state IN ('active', 'past_due', 'cancelled') AS now_valid
FROM subscriptions JOIN spelled USING (batch_id, line_no) LEFT JOIN faults USING (batch_id, line_no)
