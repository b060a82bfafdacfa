SELECT experiment_id, user_id, workspace_id, experiment_name, variant, assigned_at, batch_id, line_no, _loaded_at
FROM experiments
LEFT JOIN (SELECT batch_id, max(loaded_at) AT TIME ZONE 'UTC' AS _loaded_at FROM drop_loads GROUP BY 1) USING (batch_id)
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, user_id ORDER BY coalesce(_loaded_at, TIMESTAMP '1970-01-01') DESC, batch_id, line_no
) = 1
