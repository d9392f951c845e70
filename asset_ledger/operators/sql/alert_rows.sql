SELECT d.workspace_environment AS tier,
  CAST(row_number() OVER (PARTITION BY d.workspace_environment
       ORDER BY d.create_time DESC, d.dashboard_id, d.creator_user_name NULLS FIRST,
                d.workspace_name NULLS FIRST) AS INTEGER) AS rank,
  d.dashboard_id, d.creator_user_name AS creator, d.workspace_name,
  strftime(d.create_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS created_at
FROM dashboard_state d
WHERE d.lifecycle_status = 'ACTIVE'
  AND d.workspace_environment IN (SELECT tier FROM alert_rules)
  AND d.workspace_environment IN ('SIT', 'Test', 'Dev', 'Production')
  AND d.create_time IS NOT NULL
  AND d.seed_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND d.seed_timestamp < TIMESTAMPTZ '2026-12-02 00:00:00+00'
