WITH mark AS (
  SELECT COALESCE(MAX(seed_timestamp) FILTER (WHERE source = 'AUDIT_LOG'),
                  TIMESTAMPTZ '2025-09-05 00:00:00+00') AS m FROM dashboard_state
),
lifecycle AS (
  SELECT request_params['dashboard_id'] AS dashboard_id, CAST(workspace_id AS BIGINT) AS workspace_id,
         action_name, event_time
  FROM audit_log
  WHERE action_name IN ('createDashboard', 'updateDashboard', 'trashDashboard')
    AND request_params['dashboard_id'] IS NOT NULL
)
SELECT dashboard_id,
  MIN(event_time) FILTER (WHERE action_name = 'createDashboard' AND event_time <= (SELECT m FROM mark)) AS first_create,
  arg_min(workspace_id, struct_pack(t := event_time, w := workspace_id))
    FILTER (WHERE action_name = 'createDashboard' AND event_time <= (SELECT m FROM mark)) AS workspace_id,
  CAST(COUNT(*) FILTER (WHERE event_time <= (SELECT m FROM mark)) AS BIGINT) AS n_events,
  COALESCE(bool_or(action_name = 'createDashboard' AND event_time > (SELECT m FROM mark)), false) AS later_create
FROM lifecycle
WHERE dashboard_id NOT IN (SELECT dashboard_id FROM dashboard_state WHERE dashboard_id IS NOT NULL)
GROUP BY dashboard_id
HAVING first_create IS NOT NULL
