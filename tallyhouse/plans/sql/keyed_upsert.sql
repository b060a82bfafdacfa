SELECT * EXCLUDE (line_no), CASE
    WHEN batch_id < '2026-01-01' THEN 'kept'
    WHEN subscription_id IN (SELECT subscription_id FROM subscriptions WHERE batch_id < '2026-01-01') THEN 'updated'
    ELSE 'inserted'
END AS action
FROM subscriptions
QUALIFY subscription_id IS NULL OR row_number() OVER (PARTITION BY subscription_id ORDER BY batch_id DESC, line_no) = 1
