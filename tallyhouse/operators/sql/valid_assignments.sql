-- Every copy of every valid assignment row, typed. Times are in UTC.
SELECT
    experiment_id, workspace_id, user_id, experiment_name, regexp_extract(variant, '\w+') AS variant,
    TRY_CAST(regexp_extract(assigned_at, '[!-~]+') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS assigned_at,
    batch_id, line_no
FROM experiments ANTI JOIN (SELECT * FROM broken_rules WHERE entity = 'experiments') USING (batch_id, line_no)
