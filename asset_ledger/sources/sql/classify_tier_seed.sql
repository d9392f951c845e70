WITH t AS (
  SELECT workspace_id, workspace_name, lower(workspace_name) AS n FROM workspaces
),
c AS (
  SELECT workspace_id, workspace_name,
    CASE
      WHEN contains(n, '-prod-') OR ends_with(n, '-prod') OR list_contains(string_split(n, '-'), 'prod')
        THEN 'Production'
      WHEN contains(n, '-cat-') OR contains(n, '-test-') OR ends_with(n, '-cat') OR ends_with(n, '-test')
        THEN 'Test'
      WHEN contains(n, '-sit-') OR ends_with(n, '-sit') OR contains(n, 'devsit') THEN 'SIT'
      WHEN contains(n, '-dev-') OR ends_with(n, '-dev') OR starts_with(n, 'dev-') THEN 'Dev'
      ELSE 'Unclassified'
    END AS workspace_environment
  FROM t
)
SELECT workspace_id, workspace_name, workspace_environment, workspace_environment = 'SIT' AS is_deprecated
FROM c
