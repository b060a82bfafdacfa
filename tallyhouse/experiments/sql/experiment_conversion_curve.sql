WITH horizon AS (
    SELECT greatest((SELECT max(event_ts) FROM silver_app_events), max(assigned_at)) AS until FROM experiment_user_flags
), watched AS (
    SELECT
        experiment_id, variant, first_publish_ts IS NOT NULL AS converted,
        (epoch_us(coalesce(first_publish_ts, until)) - epoch_us(assigned_at)) // 86400000000 AS waited
    FROM experiment_user_flags, horizon
), steps AS (
    SELECT
        experiment_id, variant, days_since_assignment,
        count(*) FILTER (converted AND waited = days_since_assignment) AS converted_users,
        count(*) FILTER (waited >= days_since_assignment) AS waiting_users
    FROM (SELECT experiment_id, unnest(range(max(waited) + 1)) AS days_since_assignment FROM watched GROUP BY 1)
    JOIN watched USING (experiment_id)
    GROUP BY experiment_id, variant, days_since_assignment
)
SELECT *, 1 - product(1 - converted_users / greatest(waiting_users, 1)) OVER (
    PARTITION BY experiment_id, variant ORDER BY days_since_assignment
) AS converted_share
FROM steps
