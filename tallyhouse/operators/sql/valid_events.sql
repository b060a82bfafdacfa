-- Every copy of every valid event row, typed. Times are in UTC.
SELECT
    event_id, TRY_CAST(regexp_extract(event_ts, '[!-~]+') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS event_ts,
    user_id, workspace_id, regexp_extract(event_name, '\w+') AS event_name,
    CASE WHEN regexp_matches(project_id, '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]') THEN project_id END AS project_id,
    nullif(regexp_extract(asset_type, '\w+'), '') AS asset_type,
    CASE WHEN regexp_matches(experiment_id, '[^\p{Z}\x09-\x0D\x1C-\x1F\x85]') THEN experiment_id END AS experiment_id,
    TRY_CAST(regexp_extract(event_value, '[!-~]+') AS BIGINT) AS event_value,
    batch_id, line_no
FROM app_events ANTI JOIN (SELECT * FROM broken_rules WHERE entity = 'app_events') USING (batch_id, line_no)
