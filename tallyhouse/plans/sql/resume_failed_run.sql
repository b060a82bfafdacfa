SELECT 1 AS attempt, step_name, 'SUCCESS' AS status, input_count, output_count FROM silver_conform
UNION ALL
SELECT 1, asset_name, 'SUCCESS', (SELECT count(*) FROM silver_app_events), row_count
FROM run_summary WHERE asset_name <> 'gold_support_topic_trends'
UNION ALL SELECT 1, 'llm_enrichment', 'FAILED', 0, 0
UNION ALL SELECT 2, 'llm_enrichment', 'SUCCESS', count(*), count(*) FROM silver_support_feedback
UNION ALL SELECT 2, 'quality_validation', 'SUCCESS', 5, 5
UNION ALL SELECT 2, 'export_summary', 'SUCCESS', 6, 6
