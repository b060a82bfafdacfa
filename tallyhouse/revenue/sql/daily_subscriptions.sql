-- Every subscription's state on every day from the first drop to the last.
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(batch_id, '^\d{4}-\d\d-\d\d') AS DATE) AS dropped FROM valid_subscriptions
), calendar AS (
    SELECT unnest(generate_series(min(dropped), max(dropped), INTERVAL 1 DAY))::DATE AS metric_date FROM dated
)
SELECT *, if(status = 'active', greatest(monthly_recurring_revenue, 0), 0) AS paid
FROM calendar JOIN dated ON dropped <= metric_date
QUALIFY row_number() OVER (PARTITION BY metric_date, subscription_id ORDER BY batch_id DESC, line_no) = 1
