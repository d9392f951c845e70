-- with: listing_steps.sql
, src AS (
  SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
         workspace_name, workspace_id, workspace_environment,
         workspace_environment = 'SIT' AS is_deprecated,
         DATE '2026-10-01' AS first_seen_date, 'API_SEED' AS source,
         TIMESTAMPTZ '2026-10-01 12:00:03+00' AS seed_timestamp
  FROM staged_all WHERE run_id = 734118902998204
)
SELECT t.dashboard_id, t.creator_user_name, t.create_time,
  CASE WHEN s.dashboard_id IS NULL THEN t.update_time ELSE s.update_time END AS update_time,
  CASE WHEN s.dashboard_id IS NULL THEN t.parent_path ELSE s.parent_path END AS parent_path,
  CASE WHEN s.dashboard_id IS NULL THEN t.lifecycle_status ELSE s.lifecycle_status END AS lifecycle_status,
  t.workspace_name, t.workspace_id, t.workspace_environment, t.is_deprecated, t.first_seen_date,
  t.source, t.seed_timestamp
FROM dashboard_state t LEFT JOIN src s ON s.dashboard_id = t.dashboard_id
UNION ALL
SELECT * FROM src s WHERE NOT EXISTS (SELECT 1 FROM dashboard_state t WHERE t.dashboard_id = s.dashboard_id)
