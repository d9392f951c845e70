WITH lifecycle AS (
  SELECT request_params['dashboard_id'] AS dashboard_id, CAST(workspace_id AS BIGINT) AS workspace_id,
         action_name, event_time
  FROM audit_log
  WHERE action_name IN ('createDashboard', 'updateDashboard', 'trashDashboard')
    AND request_params['dashboard_id'] IS NOT NULL
),
per_id AS (
  SELECT dashboard_id,
    MIN(event_time) FILTER (WHERE action_name = 'createDashboard') AS create_time,
    MIN(event_time) FILTER (WHERE action_name = 'trashDashboard') AS trash_time,
    arg_min(workspace_id, struct_pack(t := event_time, w := workspace_id))
      FILTER (WHERE action_name = 'createDashboard') AS workspace_id
  FROM lifecycle GROUP BY dashboard_id
)
SELECT dashboard_id, create_time, trash_time, workspace_id,
       CAST((epoch_us(trash_time) - epoch_us(create_time)) // 1000000 AS BIGINT) AS seconds
FROM per_id
WHERE trash_time >= create_time AND trash_time < create_time + INTERVAL 24 HOUR
