-- Every copy of every valid subscription row, typed.
SELECT
    subscription_id, workspace_id,
    regexp_extract(plan_tier, '\w+') AS plan_tier, regexp_extract(status, '\w+') AS status,
    TRY_CAST(regexp_extract(seats, '[!-~]+') AS BIGINT) AS seats,
    TRY_CAST(regexp_extract(start_date, '[!-~]+') AS DATE) AS start_date,
    TRY_CAST(regexp_extract(renewal_date, '[!-~]+') AS DATE) AS renewal_date,
    TRY_CAST(regexp_extract(monthly_recurring_revenue, '[!-~]+') AS BIGINT) AS monthly_recurring_revenue,
    batch_id, line_no
FROM subscriptions ANTI JOIN (SELECT * FROM broken_rules WHERE entity = 'subscriptions') USING (batch_id, line_no)
