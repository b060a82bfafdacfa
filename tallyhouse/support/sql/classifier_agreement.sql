WITH predictions AS (
    SELECT 'rules' AS classifier, ticket_id, topic FROM enrich_feedback
    UNION ALL SELECT 'provider', ticket_id, topic FROM provider_verdicts
)
SELECT
    classifier, l.topic AS labelled_topic, p.topic AS predicted_topic, count(*) AS ticket_count,
    count(*) / sum(count(*)) OVER (PARTITION BY classifier, l.topic) AS share_of_labelled,
    count(*) / sum(count(*)) OVER (PARTITION BY classifier, p.topic) AS share_of_predicted
FROM predictions p JOIN ticket_labels l USING (ticket_id)
GROUP BY classifier, l.topic, p.topic
