SELECT
    u.user_id, masked.email, masked.full_name, workspace_id, workspace_name, role, region,
    masked.acquisition_channel, signup_date, is_enterprise, batch_id AS _batch_id
FROM valid_users u JOIN sanitize_users masked USING (batch_id, line_no)
QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY batch_id DESC, line_no) = 1
