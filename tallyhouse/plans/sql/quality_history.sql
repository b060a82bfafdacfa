WITH drops AS (
    SELECT batch_id AS id FROM app_events
    UNION SELECT batch_id FROM users_workspaces
    UNION SELECT batch_id FROM subscriptions
), repeated AS (
    SELECT batch_id FROM users_workspaces GROUP BY batch_id, user_id HAVING count(*) > 1
), checks (batch_id, check_name, otherwise, observed_value) AS (
    SELECT id, 'primary_key_uniqueness', 'FAIL', (SELECT count(*) FROM repeated WHERE batch_id = id) FROM drops
    UNION ALL
    SELECT id, 'plan_tier_enum', 'FAIL', (
        SELECT count(*) FROM subscriptions
        WHERE batch_id = id AND coalesce(plan_tier, '') NOT IN ('starter', 'professional', 'enterprise', 'trial')
    ) FROM drops
    UNION ALL
    SELECT id, 'invalid_event_name', 'WARN', (
        SELECT count(*) FROM quarantine_rows WHERE entity = 'app_events' AND batch_id <= id
    ) FROM drops
)
SELECT batch_id, check_name, if(observed_value = 0, 'PASS', otherwise) AS status, observed_value FROM checks
