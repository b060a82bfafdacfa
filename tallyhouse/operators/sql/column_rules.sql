-- Every source column with its rules. list_place is the order in which list errors are reported.
SELECT * FROM (VALUES
    ('app_events', 1, 1, 'event_id', true, NULL, NULL),
    ('app_events', 2, 2, 'event_ts', true, 'timestamp', NULL),
    ('app_events', 3, 3, 'user_id', true, NULL, NULL),
    ('app_events', 4, 4, 'workspace_id', true, NULL, NULL),
    ('app_events', 5, 5, 'event_name', true, NULL,
        ['signup', 'login', 'create_project', 'upload_asset', 'generate_asset', 'invite_collaborator', 'publish']),
    ('app_events', 6, 6, 'project_id', false, NULL, NULL),
    ('app_events', 7, 7, 'asset_type', false, NULL, ['image', 'video', 'document']),
    ('app_events', 8, 8, 'experiment_id', false, NULL, NULL),
    ('app_events', 9, 9, 'event_value', false, 'integer', NULL),
    ('users_workspaces', 1, 1, 'user_id', true, NULL, NULL),
    ('users_workspaces', 2, 2, 'email', true, NULL, NULL),
    ('users_workspaces', 3, 3, 'full_name', true, NULL, NULL),
    ('users_workspaces', 4, 4, 'workspace_id', true, NULL, NULL),
    ('users_workspaces', 5, 5, 'workspace_name', true, NULL, NULL),
    ('users_workspaces', 6, 6, 'role', true, NULL, ['admin', 'owner', 'editor', 'analyst']),
    ('users_workspaces', 7, 7, 'region', true, NULL, ['APAC', 'EMEA', 'NA']),
    ('users_workspaces', 8, 8, 'acquisition_channel', true, NULL, NULL),
    ('users_workspaces', 9, 9, 'signup_date', true, 'date', NULL),
    ('users_workspaces', 10, 10, 'is_enterprise', false, NULL, ['true', 'false']),
    ('subscriptions', 1, 1, 'subscription_id', true, NULL, NULL),
    ('subscriptions', 2, 2, 'workspace_id', true, NULL, NULL),
    ('subscriptions', 3, 3, 'plan_tier', true, NULL, ['starter', 'professional', 'enterprise', 'trial']),
    ('subscriptions', 4, 4, 'status', true, NULL, ['active', 'past_due', 'cancelled']),
    ('subscriptions', 5, 5, 'seats', true, 'integer', NULL),
    ('subscriptions', 6, 6, 'start_date', true, 'date', NULL),
    ('subscriptions', 7, 7, 'renewal_date', true, 'date', NULL),
    ('subscriptions', 8, 8, 'monthly_recurring_revenue', true, 'integer', NULL),
    ('experiments', 1, 1, 'experiment_id', true, NULL, NULL),
    ('experiments', 2, 2, 'workspace_id', true, NULL, NULL),
    ('experiments', 3, 3, 'user_id', true, NULL, NULL),
    ('experiments', 4, 4, 'experiment_name', true, NULL, NULL),
    ('experiments', 5, 5, 'variant', true, NULL, ['control', 'variant_a', 'variant_b']),
    ('experiments', 6, 6, 'assigned_at', true, 'timestamp', NULL),
    ('support_feedback', 1, 1, 'ticket_id', true, NULL, NULL),
    ('support_feedback', 2, 2, 'created_at', true, 'timestamp', NULL),
    ('support_feedback', 3, 3, 'user_id', true, NULL, NULL),
    ('support_feedback', 4, 4, 'workspace_id', true, NULL, NULL),
    ('support_feedback', 5, 7, 'product_area', true, NULL,
        ['editor', 'billing', 'collaboration', 'onboarding', 'analytics']),
    ('support_feedback', 6, 5, 'priority', true, NULL, ['low', 'medium', 'high']),
    ('support_feedback', 7, 6, 'resolution_status', true, NULL, ['open', 'resolved', 'escalated']),
    ('support_feedback', 8, 8, 'feedback_text', true, NULL, NULL),
    ('support_feedback', 9, 9, 'user_comment', false, NULL, NULL)
) AS rules (entity, place, list_place, column_name, required, type_name, allowed)
