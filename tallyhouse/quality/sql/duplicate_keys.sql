SELECT entity, key_1, key_2, count(*) AS row_count, count(DISTINCT batch_id) AS drop_count
FROM raw_keys GROUP BY ALL HAVING count(*) > 1
