SELECT d.dashboard_id, d.workspace_id, d.workspace_name AS inventory_name,
       w.workspace_name AS current_name,
       CASE WHEN w.workspace_id IS NULL THEN 'unknown_workspace' ELSE 'name_mismatch' END AS issue
FROM dashboard_state d
LEFT JOIN workspaces w ON CAST(w.workspace_id AS BIGINT) = d.workspace_id
WHERE d.workspace_id IS NOT NULL
  AND (w.workspace_id IS NULL OR d.workspace_name IS DISTINCT FROM w.workspace_name)
