SELECT * FROM dashboard_state
WHERE lifecycle_status = 'ACTIVE'
  AND workspace_environment IN ('SIT', 'Test', 'Dev', 'Production')
  AND seed_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND seed_timestamp < TIMESTAMPTZ '2026-12-02 00:00:00+00'
