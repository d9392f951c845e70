-- with: listing_steps.sql
, targets AS (
  SELECT rtrim(CASE WHEN starts_with(workspace_url, 'https://') THEN workspace_url
                    ELSE 'https://' || workspace_url END, '/') AS request_host
  FROM (
    SELECT arg_max(workspace_url, CAST(workspace_id AS BIGINT)) AS workspace_url
    FROM workspaces WHERE status = 'RUNNING' GROUP BY workspace_name
  ) WHERE workspace_url IS NOT NULL AND workspace_url <> ''
)
SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
       workspace_name, workspace_id, workspace_environment,
       workspace_environment = 'SIT' AS is_deprecated,
       DATE '2026-06-01' AS first_seen_date, 'API_SEED' AS source,
       TIMESTAMPTZ '2026-06-01 12:00:00+00' AS seed_timestamp
FROM staged_all
WHERE run_id = 734118902337561 AND request_host IN (SELECT request_host FROM targets)
