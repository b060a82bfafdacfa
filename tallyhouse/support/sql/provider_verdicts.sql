-- Every current ticket with the external classifier's last usable answer.
WITH usable AS (
    SELECT d.*, received_at FROM provider_reply_decode d JOIN provider_replies USING (reply_id) WHERE outcome = 'ok'
)
SELECT ticket_id, created_at, coalesce(topic, 'unknown') AS topic, sentiment, coalesce(confidence, 0) AS confidence
FROM silver_support_feedback LEFT JOIN usable USING (ticket_id)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at DESC, reply_id DESC) = 1
