WITH rows AS (
  SELECT DISTINCT ON (event_id) event_id, request_params['dashboard_id'] AS dashboard_id,
         action_name, CAST(workspace_id AS BIGINT) AS workspace_id, event_time
  FROM audit_log
  WHERE action_name IN ('createDashboard', 'updateDashboard', 'trashDashboard')
),
created AS (
  SELECT DISTINCT request_params['dashboard_id'] AS dashboard_id FROM audit_log
  WHERE action_name = 'createDashboard' AND request_params['dashboard_id'] IS NOT NULL
),
labelled AS (
  SELECT r.*,
    CASE
      WHEN r.dashboard_id IS NULL THEN 'missing_id'
      WHEN w.workspace_id IS NULL THEN 'unknown_workspace'
      WHEN w.status <> 'RUNNING' THEN 'workspace_not_running'
      WHEN r.action_name IN ('updateDashboard', 'trashDashboard')
           AND r.dashboard_id NOT IN (SELECT dashboard_id FROM created)
           AND r.dashboard_id NOT IN (SELECT dashboard_id FROM dashboard_state WHERE dashboard_id IS NOT NULL)
        THEN 'no_create'
    END AS reason
  FROM rows r LEFT JOIN workspaces w ON CAST(w.workspace_id AS BIGINT) = r.workspace_id
)
SELECT event_id, dashboard_id, action_name, workspace_id, event_time, reason
FROM labelled WHERE reason IS NOT NULL
