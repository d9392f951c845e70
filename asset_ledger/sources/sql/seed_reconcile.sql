-- with: listing_steps.sql
, listed AS (
  SELECT dashboard_id, workspace_id, lifecycle_status FROM staged_all WHERE run_id = 734118902998204
),
scope AS (
  SELECT DISTINCT CAST(w.workspace_id AS BIGINT) AS workspace_id
  FROM workspaces w JOIN outcome o
    ON o.request_host = rtrim(CASE WHEN starts_with(w.workspace_url, 'https://') THEN w.workspace_url
                                   ELSE 'https://' || w.workspace_url END, '/')
  WHERE o.run_id = 734118902998204 AND NOT o.failed AND w.workspace_url <> ''
)
SELECT l.dashboard_id, l.workspace_id, 'missing_in_inventory' AS side,
       CAST(NULL AS VARCHAR) AS inventory_status, l.lifecycle_status AS listed_status
FROM listed l WHERE NOT EXISTS (SELECT 1 FROM dashboard_state d WHERE d.dashboard_id = l.dashboard_id)
UNION ALL
SELECT d.dashboard_id, d.workspace_id, 'missing_in_listing', d.lifecycle_status, NULL
FROM dashboard_state d
WHERE d.workspace_id IN (SELECT workspace_id FROM scope)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.dashboard_id = d.dashboard_id)
UNION ALL
SELECT d.dashboard_id, l.workspace_id, 'status_differs', d.lifecycle_status, l.lifecycle_status
FROM dashboard_state d JOIN listed l ON l.dashboard_id = d.dashboard_id
WHERE d.lifecycle_status IS DISTINCT FROM l.lifecycle_status
