WITH judged AS (
    SELECT DISTINCT reply_id, ticket_id, body, CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN 'ok'
        ELSE 'malformed'
    END AS outcome
    FROM provider_replies
)
SELECT
    reply_id, ticket_id, outcome,
    if(json_type(reply, '$.topic') = 'VARCHAR', reply ->> 'topic', NULL) AS topic,
    if(json_type(reply, '$.summary') = 'VARCHAR', reply ->> 'summary', NULL) AS summary,
    if(json_type(reply, '$.sentiment') = 'VARCHAR', reply ->> 'sentiment', NULL) AS sentiment,
    if(json_type(reply, '$.severity_hint') = 'VARCHAR', reply ->> 'severity_hint', NULL) AS severity_hint,
    if(json_type(reply, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), reply ->> 'confidence', NULL)::DOUBLE
        AS confidence
FROM (SELECT *, if(outcome = 'ok', body, NULL) AS reply FROM judged)
