SELECT * REPLACE (retained_workspaces AS cohort_size, 1::DOUBLE AS retention_rate) FROM workspace_retention
