SELECT * FROM silver_app_events
