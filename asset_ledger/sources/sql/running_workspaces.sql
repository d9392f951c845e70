SELECT workspace_id, workspace_name, workspace_url FROM workspaces WHERE status = 'RUNNING'
