SELECT r.tier, r.ordinal,
  CAST((SELECT COUNT(*) FROM dashboard_state d
        WHERE d.workspace_environment = r.tier AND d.lifecycle_status = 'ACTIVE'
          AND d.seed_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
          AND d.seed_timestamp < TIMESTAMPTZ '2026-12-02 00:00:00+00') AS BIGINT) AS new_dashboards
FROM alert_rules r
