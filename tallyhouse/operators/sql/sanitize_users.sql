SELECT
    batch_id, line_no, user_id,
    CASE
        WHEN email LIKE '@%' THEN 'u***' || email
        WHEN email LIKE '%@%' THEN regexp_replace(email, '(?s)^(.)[^@]*', '\1***')
        ELSE ''
    END AS email,
    coalesce('user_' || lower(nullif(user_id, '')), 'anonymous_user') AS full_name,
    lower(trim(regexp_replace(coalesce(acquisition_channel, ''), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g')))
        AS acquisition_channel
FROM users_workspaces
