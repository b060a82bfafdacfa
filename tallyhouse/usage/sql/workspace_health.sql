WITH ids AS (
    SELECT workspace_id AS id FROM silver_app_events
    UNION SELECT workspace_id FROM silver_users_workspaces
    UNION SELECT workspace_id FROM silver_subscriptions
    UNION SELECT workspace_id FROM silver_experiments
    UNION SELECT workspace_id FROM silver_support_feedback
), recent AS (
    SELECT * FROM silver_app_events WHERE event_ts::DATE BETWEEN DATE '2026-03-31' - 27 AND DATE '2026-03-31'
), paying AS (
    SELECT *, monthly_recurring_revenue AS paid FROM silver_subscriptions WHERE status = 'active' AND paid > 0
), tickets AS (
    SELECT * FROM silver_support_feedback JOIN enrich_feedback USING (ticket_id)
), measured AS (
    SELECT
        id,
        (SELECT count(*) FROM silver_users_workspaces WHERE workspace_id = id) AS members,
        (SELECT max(event_ts) FROM silver_app_events WHERE workspace_id = id) AS last_event_ts,
        (SELECT count(*) FROM recent WHERE workspace_id = id) AS events_28d,
        (SELECT count(DISTINCT user_id) FROM recent WHERE workspace_id = id) AS active_users_28d,
        (SELECT coalesce(sum(seats), 0)::BIGINT FROM paying WHERE workspace_id = id) AS paid_seats,
        (SELECT coalesce(sum(paid), 0)::BIGINT FROM paying WHERE workspace_id = id) AS monthly_recurring_revenue,
        (SELECT count(DISTINCT experiment_id) FROM silver_experiments WHERE workspace_id = id) AS experiment_count,
        (SELECT count(*) FROM tickets WHERE workspace_id = id AND resolution_status IN ('open', 'escalated'))
            AS unresolved_tickets,
        (SELECT count(*) FROM tickets WHERE workspace_id = id AND sentiment = 'negative') AS negative_tickets
    FROM ids
)
SELECT * RENAME (id AS workspace_id), monthly_recurring_revenue > 0 AND events_28d = 0 AS at_risk FROM measured
