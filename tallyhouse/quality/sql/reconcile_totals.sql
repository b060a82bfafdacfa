WITH daily AS (
    SELECT
        b.event_ts::DATE AS metric_date, count(*) AS bronze_total,
        count(DISTINCT c.event_id) AS gold_total, count(*) - count(c.event_id) AS corrected_rows
    FROM valid_events b
    LEFT JOIN silver_app_events c
        ON (c.event_id, c.event_name, c.event_ts::DATE) = (b.event_id, b.event_name, b.event_ts::DATE)
    WHERE b.event_name = 'publish' GROUP BY ALL
)
SELECT
    metric_date, bronze_total, gold_total, bronze_total - gold_total AS difference, difference = 0 AS reconciled,
    corrected_rows, difference - corrected_rows AS repeated_rows
FROM daily
