WITH hosts AS (SELECT DISTINCT request_host AS host FROM listing_pages),
cand AS (
  SELECT h.host,
    arg_min(CAST(w.workspace_id AS BIGINT), CAST(w.workspace_id AS BIGINT)) AS workspace_id,
    arg_min(w.workspace_name, CAST(w.workspace_id AS BIGINT)) AS workspace_name,
    COUNT(w.workspace_id) AS n
  FROM hosts h LEFT JOIN workspaces w ON w.workspace_url = h.host OR w.workspace_url = h.host || '/'
  GROUP BY h.host
),
named AS (
  SELECT host, workspace_id,
    CASE WHEN n > 0 THEN workspace_name
         WHEN host IS NULL OR host = '' THEN 'unknown'
         ELSE split_part(split_part(host, '//', 2), '.', 1) END AS workspace_name
  FROM cand
),
c AS (
  SELECT host, workspace_id, workspace_name, lower(workspace_name) AS n FROM named
),
tiered AS (
  SELECT host, workspace_id, workspace_name,
    CASE
      WHEN contains(n, '-prod-') OR ends_with(n, '-prod') OR list_contains(string_split(n, '-'), 'prod') THEN 'Production'
      WHEN contains(n, '-cat-') OR contains(n, '-test-') OR ends_with(n, '-cat') OR ends_with(n, '-test') THEN 'Test'
      WHEN contains(n, '-sit-') OR ends_with(n, '-sit') OR contains(n, 'devsit') THEN 'SIT'
      WHEN contains(n, '-dev-') OR ends_with(n, '-dev') OR starts_with(n, 'dev-') THEN 'Dev'
      ELSE 'Unclassified'
    END AS workspace_environment
  FROM c
)
SELECT host, workspace_id, workspace_name, workspace_environment,
       workspace_environment = 'SIT' AS is_deprecated
FROM tiered
