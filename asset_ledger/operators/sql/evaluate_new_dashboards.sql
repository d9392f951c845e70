WITH counts AS (
  SELECT r.tier, r.ordinal, r.prefix, r.notice,
    (SELECT COUNT(*) FROM dashboard_state d
     WHERE d.workspace_environment = r.tier AND d.lifecycle_status = 'ACTIVE'
       AND d.seed_timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
       AND d.seed_timestamp < TIMESTAMPTZ '2026-12-02 00:00:00+00') AS n
  FROM alert_rules r
),
summary AS (
  SELECT CASE WHEN COUNT(*) FILTER (WHERE n > 0) = 0 THEN 'OK'
              ELSE 'TRIGGERED: ' || string_agg(tier || '=' || CAST(n AS VARCHAR), ', ' ORDER BY ordinal)
                                    FILTER (WHERE n > 0) END AS summary
  FROM counts
)
SELECT tier, ordinal, CAST(n AS BIGINT) AS new_dashboards,
  CASE WHEN n > 0 THEN prefix || ' ' || CAST(n AS VARCHAR) || ' new dashboard(s) in ' || tier || '. ' || notice
       ELSE 'No new dashboards in ' || tier END AS notice,
  (SELECT summary FROM summary) AS summary
FROM counts
