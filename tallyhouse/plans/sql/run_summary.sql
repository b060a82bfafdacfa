SELECT (SELECT max(batch_id) FROM app_events) AS batch_id, * FROM (
    SELECT 'gold_daily_product_metrics' AS asset_name, count(*) AS row_count FROM daily_product_metrics
    UNION ALL SELECT 'gold_activation_funnel', count(*) FROM activation_funnel
    UNION ALL SELECT 'gold_feature_adoption', count(*) FROM feature_adoption
    UNION ALL SELECT 'gold_workspace_retention', count(*) FROM workspace_retention
    UNION ALL SELECT 'gold_experiment_readout', count(*) FROM experiment_readout
    UNION ALL SELECT 'gold_support_topic_trends', count(*) FROM support_topic_trends
)
