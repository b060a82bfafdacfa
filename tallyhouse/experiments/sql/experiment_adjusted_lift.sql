WITH outcomes AS (
    SELECT
        a.experiment_id, a.user_id, variant,
        count(*) FILTER (event_ts >= assigned_at - INTERVAL 14 DAY AND event_ts < assigned_at) AS x,
        count(*) FILTER (event_ts >= assigned_at AND event_ts < assigned_at + INTERVAL 14 DAY) AS y
    FROM silver_experiments a
    LEFT JOIN silver_app_events e ON (e.user_id, e.workspace_id, event_name) = (a.user_id, a.workspace_id, 'publish')
    GROUP BY ALL
), slopes AS (
    SELECT experiment_id, if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS theta, avg(x) AS usual
    FROM outcomes GROUP BY experiment_id
), arms AS (
    SELECT
        experiment_id, variant, count(*) AS assigned_users, theta, avg(y) AS mean_publishes,
        avg(y - theta * (x - usual)) AS adjusted_mean
    FROM outcomes JOIN slopes USING (experiment_id) GROUP BY experiment_id, variant, theta
)
SELECT v.*, v.adjusted_mean - c.adjusted_mean AS adjusted_lift
FROM arms v LEFT JOIN arms c ON c.experiment_id = v.experiment_id AND c.variant = 'control'
