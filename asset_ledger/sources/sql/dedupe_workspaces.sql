SELECT arg_max(workspace_id, CAST(workspace_id AS BIGINT)) AS workspace_id, workspace_name,
       arg_max(workspace_url, CAST(workspace_id AS BIGINT)) AS workspace_url
FROM workspaces WHERE status = 'RUNNING'
GROUP BY workspace_name
