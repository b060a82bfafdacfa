WITH drops AS (
    SELECT DISTINCT batch_id, try_cast(regexp_extract(batch_id, '^\d{4}-\d{2}-\d{2}') AS DATE) AS day
    FROM raw_keys WHERE NOT ends_with(batch_id, '_late_arrivals')
), gaps AS (
    SELECT day, round((lead(day) OVER (ORDER BY batch_id) - day) / 7)::INTEGER AS weeks FROM drops
), due AS (
    SELECT batch_id, false AS missing FROM drops
    UNION ALL SELECT (day + 7 * unnest(range(1, weeks))::INTEGER)::VARCHAR, true FROM gaps
), grid AS (
    SELECT unnest((SELECT list(DISTINCT entity) FROM column_rules)) AS entity, batch_id, missing FROM due
), counted AS (
    SELECT entity, batch_id, missing, count(line_no) AS row_count, median(if(missing, NULL, count(line_no))) OVER (
        PARTITION BY entity ORDER BY batch_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS usual_rows
    FROM grid LEFT JOIN raw_keys USING (entity, batch_id) GROUP BY entity, batch_id, missing
)
SELECT * EXCLUDE (missing), CASE
    WHEN missing THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'low' WHEN row_count > usual_rows * 2 THEN 'high'
END AS alert
FROM counted
