WITH arms AS (
    SELECT experiment_id, variant, count(*) AS n, count(first_publish_ts) AS x, x / n AS p
    FROM experiment_user_flags GROUP BY experiment_id, variant
), pairs AS (
    SELECT
        experiment_id, v.variant, v.n AS assigned_users, c.n AS control_users, v.p - c.p AS lift,
        1.96 * sqrt(v.p * (1 - v.p) / v.n + c.p * (1 - c.p) / c.n) AS margin, (v.x + c.x) / (v.n + c.n) AS pooled
    FROM arms v JOIN arms c USING (experiment_id) WHERE c.variant = 'control' AND v.variant <> 'control'
)
SELECT
    * EXCLUDE (margin, pooled), lift - margin AS ci_low, lift + margin AS ci_high,
    lift / nullif(sqrt(pooled * (1 - pooled) * (1 / assigned_users + 1 / control_users)), 0) AS z_score,
    (abs(z_score) > 1.96) IS TRUE AS significant
FROM pairs
