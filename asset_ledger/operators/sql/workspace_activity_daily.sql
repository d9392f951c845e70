WITH rows AS (
  SELECT DISTINCT ON (event_id) event_id, workspace_id, event_date, action_name,
         request_params['dashboard_id'] AS dashboard_id, lower(user_identity.email) AS email
  FROM audit_log WHERE service_name = 'dashboards'
)
SELECT workspace_id, event_date,
  CAST(COUNT(*) FILTER (WHERE action_name = 'createDashboard') AS BIGINT) AS creates,
  CAST(COUNT(*) FILTER (WHERE action_name = 'updateDashboard') AS BIGINT) AS updates,
  CAST(COUNT(*) FILTER (WHERE action_name = 'trashDashboard') AS BIGINT) AS trashes,
  CAST(COUNT(*) FILTER (WHERE action_name = 'getDashboard') AS BIGINT) AS views,
  CAST(COUNT(*) FILTER (WHERE action_name = 'publishDashboard') AS BIGINT) AS publishes,
  CAST(COUNT(DISTINCT dashboard_id) AS BIGINT) AS dashboards,
  CAST(COUNT(DISTINCT email) AS BIGINT) AS users
FROM rows GROUP BY workspace_id, event_date
