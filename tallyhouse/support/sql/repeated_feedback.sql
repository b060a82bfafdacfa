SELECT
    feedback_hash, count(*) AS ticket_count, count(DISTINCT workspace_id) AS workspaces,
    count(*) FILTER (resolution_status <> 'resolved') AS unresolved_tickets,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    first(ticket_id ORDER BY created_at, ticket_id) AS first_ticket_id
FROM silver_support_feedback GROUP BY ALL HAVING count(*) > 1
