-- with: listing_steps.sql
, resolved AS (
  SELECT MIN(CAST(workspace_id AS BIGINT)) AS workspace_id,
         arg_min(workspace_name, CAST(workspace_id AS BIGINT)) AS workspace_name
  FROM workspaces
  WHERE workspace_url IN ('https://ws-5456789100000000.cloud.example.net',
                          'https://ws-5456789100000000.cloud.example.net/')
),
named AS (
  SELECT p.*, r.workspace_id AS ws_id, r.workspace_name AS ws_name, lower(r.workspace_name) AS n
  FROM parsed p, resolved r
  WHERE p.run_id = 734118902998204 AND p.request_host = 'https://ws-5456789100000000.cloud.example.net'
),
src AS (
  SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
    ws_name AS workspace_name, ws_id AS workspace_id,
    CASE
      WHEN contains(n, '-prod-') OR ends_with(n, '-prod') OR list_contains(string_split(n, '-'), 'prod') THEN 'Production'
      WHEN contains(n, '-cat-') OR contains(n, '-test-') OR ends_with(n, '-cat') OR ends_with(n, '-test') THEN 'Test'
      WHEN contains(n, '-sit-') OR ends_with(n, '-sit') OR contains(n, 'devsit') THEN 'SIT'
      WHEN contains(n, '-dev-') OR ends_with(n, '-dev') OR starts_with(n, 'dev-') THEN 'Dev'
      ELSE 'Unclassified'
    END AS workspace_environment
  FROM named
),
src2 AS (
  SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
         workspace_name, workspace_id, workspace_environment,
         workspace_environment = 'SIT' AS is_deprecated,
         DATE '2026-10-01' AS first_seen_date, 'API_SEED' AS source,
         TIMESTAMPTZ '2026-10-01 12:00:03+00' AS seed_timestamp
  FROM src
)
SELECT t.dashboard_id, t.creator_user_name, t.create_time,
  CASE WHEN s.dashboard_id IS NULL THEN t.update_time ELSE s.update_time END AS update_time,
  CASE WHEN s.dashboard_id IS NULL THEN t.parent_path ELSE s.parent_path END AS parent_path,
  CASE WHEN s.dashboard_id IS NULL THEN t.lifecycle_status ELSE s.lifecycle_status END AS lifecycle_status,
  t.workspace_name, t.workspace_id, t.workspace_environment, t.is_deprecated, t.first_seen_date,
  t.source, t.seed_timestamp
FROM dashboard_state t LEFT JOIN src2 s ON s.dashboard_id = t.dashboard_id
UNION ALL
SELECT * FROM src2 s WHERE NOT EXISTS (SELECT 1 FROM dashboard_state t WHERE t.dashboard_id = s.dashboard_id)
