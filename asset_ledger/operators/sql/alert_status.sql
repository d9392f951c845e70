WITH n AS (
  SELECT r.alert_name, r.tier,
    (SELECT COUNT(*) FROM dashboard_state d
     WHERE d.workspace_environment = r.tier AND d.lifecycle_status = 'ACTIVE'
       AND d.create_time IS NOT NULL
       AND d.seed_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
       AND d.seed_timestamp < TIMESTAMPTZ '2026-12-02 00:00:00+00') AS n_rows
  FROM alert_rules r
)
SELECT alert_name, tier, DATE '2026-12-01' AS day, CAST(n_rows AS BIGINT) AS n_rows,
       CASE WHEN n_rows > 0 THEN 'TRIGGERED' ELSE 'OK' END AS status
FROM n
