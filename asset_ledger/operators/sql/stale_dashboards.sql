WITH active AS (
  SELECT DISTINCT dashboard_id FROM dashboard_state
  WHERE lifecycle_status = 'ACTIVE' AND dashboard_id IS NOT NULL
),
activity AS (
  SELECT request_params['dashboard_id'] AS dashboard_id, event_time FROM audit_log
  WHERE request_params['dashboard_id'] IS NOT NULL
)
SELECT a.dashboard_id,
  (SELECT MAX(event_time) FROM activity x WHERE x.dashboard_id = a.dashboard_id
     AND x.event_time < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS last_activity
FROM active a
WHERE NOT EXISTS (
  SELECT 1 FROM activity x WHERE x.dashboard_id = a.dashboard_id
    AND x.event_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 90 DAY
    AND x.event_time < TIMESTAMPTZ '2026-12-01 00:00:00+00')
