SELECT
    batch_id,
    bronze_rows,
    bronze_rows - (SELECT count(*) FROM valid_events v WHERE v.batch_id = d.batch_id) AS quarantined_rows,
    (SELECT count(*) FROM silver_app_events WHERE _batch_id = batch_id) AS silver_rows,
    (SELECT count(*) FROM silver_app_events WHERE _batch_id = batch_id AND event_name = 'publish') AS publish_events
FROM (SELECT batch_id, count(*) AS bronze_rows FROM app_events GROUP BY ALL) d
