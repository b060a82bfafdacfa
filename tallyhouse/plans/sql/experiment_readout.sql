SELECT
    experiment_id, experiment_name, variant,
    count(*) AS assigned_users,
    count(*) FILTER (generated_after_assignment = 1) AS generated_users,
    count(first_publish_ts) AS published_users,
    ((20000 * published_users + assigned_users) // (2 * assigned_users)) / 10000 AS publish_conversion_rate
FROM silver_experiments JOIN experiment_user_flags USING (experiment_id, user_id, variant)
GROUP BY experiment_id, experiment_name, variant
