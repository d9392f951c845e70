WITH credited AS (
  SELECT request_params['dashboard_id'] AS dashboard_id, MIN(trim(lower(user_identity.email))) AS creator
  FROM audit_log
  WHERE action_name = 'createDashboard' AND request_params['dashboard_id'] IS NOT NULL
  GROUP BY 1
),
per_creator AS (
  SELECT creator, COUNT(*) AS dashboards FROM credited WHERE creator IS NOT NULL GROUP BY creator
)
SELECT CAST(row_number() OVER (ORDER BY dashboards DESC, creator) AS INTEGER) AS rank, creator,
       CAST(dashboards AS BIGINT) AS dashboards
FROM per_creator
QUALIFY rank <= 10
