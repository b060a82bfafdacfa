WITH members AS (
    SELECT
        user_id, acquisition_channel, signup_date, strftime(signup_date, '%Y-%m') AS signup_month,
        count(*) OVER (PARTITION BY acquisition_channel, date_trunc('month', signup_date)) AS cohort_size
    FROM silver_users_workspaces
)
SELECT
    acquisition_channel, signup_month, date_diff('month', signup_date, event_ts::DATE)::INTEGER AS months_since,
    count(DISTINCT user_id) AS retained_users, cohort_size,
    ((20000 * retained_users + cohort_size) // (2 * cohort_size)) / 10000 AS retention_rate
FROM members JOIN silver_app_events USING (user_id)
WHERE months_since >= 0
GROUP BY acquisition_channel, signup_month, months_since, cohort_size
