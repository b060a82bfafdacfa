-- Every copy of every valid user row, typed and unmasked.
SELECT
    user_id, email, full_name, workspace_id, workspace_name,
    regexp_extract(role, '\w+') AS role, regexp_extract(region, '\w+') AS region, acquisition_channel,
    TRY_CAST(regexp_extract(signup_date, '[!-~]+') AS DATE) AS signup_date,
    TRY_CAST(regexp_extract(is_enterprise, '\w+') AS BOOLEAN) AS is_enterprise,
    batch_id, line_no
FROM users_workspaces
ANTI JOIN (SELECT * FROM broken_rules WHERE entity = 'users_workspaces') USING (batch_id, line_no)
