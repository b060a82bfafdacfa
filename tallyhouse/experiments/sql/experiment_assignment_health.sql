WITH arms AS (
    SELECT experiment_id AS id, count(*) AS n, avg(count(*)) OVER (PARTITION BY experiment_id) AS expected
    FROM silver_experiments GROUP BY experiment_id, variant
), versions AS (
    SELECT experiment_id, user_id, batch_id, arg_min(variant, line_no) AS variant FROM valid_assignments GROUP BY ALL
), switched AS (
    SELECT experiment_id FROM versions GROUP BY experiment_id, user_id HAVING count(DISTINCT variant) > 1
), mixed AS (
    SELECT experiment_id FROM silver_experiments GROUP BY experiment_id, workspace_id HAVING count(DISTINCT variant) > 1
)
SELECT
    id AS experiment_id, sum(n)::BIGINT AS assigned_users, count(*) AS variants,
    sum((n - expected) ** 2 / expected) AS chi_square,
    CASE variants WHEN 2 THEN chi_square > 10.828 WHEN 3 THEN chi_square > 13.816 ELSE false END AS uneven_split,
    (SELECT count(*) FROM switched s WHERE s.experiment_id = id) AS switched_users,
    (SELECT count(*) FROM mixed m WHERE m.experiment_id = id) AS mixed_workspaces
FROM arms GROUP BY id
