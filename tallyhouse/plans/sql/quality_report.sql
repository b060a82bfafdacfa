WITH totals AS (
    SELECT
        (SELECT count(*) FROM silver_app_events WHERE event_name = 'publish') AS silver,
        (SELECT coalesce(sum(publish_events), 0) FROM daily_product_metrics) AS gold
), blanks AS (
    SELECT
        count(*) - count(nullif(summary, '')) AS summaries,
        count(*) - count(nullif(topic, '')) AS topics,
        count(*) - count(nullif(sentiment, '')) AS sentiments
    FROM enrich_feedback
), checks (check_name, target_name, status, observed_value) AS (
    SELECT 'primary_key_uniqueness', 'silver_users_workspaces', if(count(*) = 0, 'PASS', 'FAIL'), count(*)::VARCHAR
    FROM (SELECT user_id FROM silver_users_workspaces GROUP BY user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'plan_tier_enum', 'silver_subscriptions', if(count(*) = 0, 'PASS', 'FAIL'), count(*)::VARCHAR
    FROM silver_subscriptions WHERE coalesce(plan_tier, '') NOT IN ('starter', 'professional', 'enterprise', 'trial')
    UNION ALL
    SELECT 'invalid_event_name', 'quarantine_app_events', if(count(*) = 0, 'PASS', 'WARN'), count(*)::VARCHAR
    FROM quarantine_rows WHERE entity = 'app_events'
    UNION ALL
    SELECT
        'publish_metric_reconciliation', 'gold_daily_product_metrics', if(silver = gold, 'PASS', 'FAIL'),
        'silver=' || silver || ',gold=' || gold
    FROM totals
    UNION ALL
    SELECT
        'null_summary_fields', 'silver_support_feedback_enriched',
        if(summaries + topics + sentiments = 0, 'PASS', 'FAIL'),
        printf('{''summary'': %d, ''topic'': %d, ''sentiment'': %d}', summaries, topics, sentiments)
    FROM blanks
)
SELECT *, (SELECT max(batch_id) FROM app_events) AS batch_id FROM checks
