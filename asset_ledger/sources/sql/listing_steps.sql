-- Steps over the recorded listing crawl, shared by the oracles that include
-- this file: the outcome of each page (its last attempt), the pages reached
-- per run and host, each workspace's outcome, the records of successful
-- workspaces, and the records' fields as the seed reads them.
WITH att AS (
  SELECT run_id, request_host, workspace_name, page_no, attempt, status_code,
    CASE WHEN status_code = 200 THEN COALESCE(json_array_length(json_extract(body, '$.dashboards')), 0)
         ELSE 0 END AS records,
    CASE WHEN status_code = 200 THEN COALESCE(json_extract_string(body, '$.next_page_token') <> '', false)
         ELSE false END AS has_token
  FROM listing_pages
),
last_attempt AS (
  SELECT run_id, request_host, page_no, MAX(attempt) AS attempts,
         arg_max(status_code, attempt) AS status_code, arg_max(records, attempt) AS records,
         arg_max(has_token, attempt) AS has_token, MAX(workspace_name) AS workspace_name
  FROM att GROUP BY run_id, request_host, page_no
),
walk AS (
  SELECT *, (status_code = 200 AND records > 0 AND has_token) AS goes_on,
    row_number() OVER (PARTITION BY run_id, request_host ORDER BY page_no) AS seq,
    COALESCE(SUM(CASE WHEN status_code = 200 AND records > 0 AND has_token THEN 0 ELSE 1 END)
      OVER (PARTITION BY run_id, request_host ORDER BY page_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before
  FROM last_attempt
),
reached AS (
  SELECT run_id, request_host, workspace_name, page_no, attempts, status_code, records, has_token,
         NOT goes_on AS final
  FROM walk WHERE stops_before = 0 AND page_no = seq
),
outcome AS (
  SELECT run_id, request_host, MAX(workspace_name) AS workspace_name, COUNT(*) AS pages,
         SUM(records) AS records, bool_or(status_code <> 200) AS failed,
         MAX(status_code) FILTER (WHERE status_code <> 200) AS error_status
  FROM reached GROUP BY run_id, request_host
),
good_pages AS (
  SELECT l.run_id, l.request_host, l.workspace_name, l.page_no,
         CAST(json_extract(l.body, '$.dashboards') AS JSON[]) AS recs
  FROM listing_pages l
  JOIN reached r ON r.run_id = l.run_id AND r.request_host = l.request_host
                AND r.page_no = l.page_no AND r.attempts = l.attempt
  JOIN outcome o ON o.run_id = l.run_id AND o.request_host = l.request_host AND NOT o.failed
  WHERE l.status_code = 200 AND r.records > 0
),
records AS (
  SELECT run_id, request_host, workspace_name, page_no,
         unnest(recs) AS record, unnest(generate_series(1, len(recs))) AS position
  FROM good_pages
),
flat AS (
  SELECT run_id, request_host, workspace_name, page_no, CAST(position AS INTEGER) AS position,
    json_extract_string(record, '$.dashboard_id') AS dashboard_id,
    CASE json_type(record, '$.creator')
      WHEN 'OBJECT' THEN json_extract_string(record, '$.creator.user_name')
      WHEN 'VARCHAR' THEN json_extract_string(record, '$.creator')
    END AS creator_user_name,
    json_extract_string(record, '$.parent_path') AS parent_path,
    CASE WHEN json_type(record, '$.lifecycle_status') IS NULL THEN 'ACTIVE'
         ELSE json_extract_string(record, '$.lifecycle_status') END AS lifecycle_status,
    json_extract_string(record, '$.create_time') AS create_time_text,
    json_extract_string(record, '$.update_time') AS update_time_text
  FROM records
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(create_time_text,
           '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$')
          AND NOT regexp_matches(create_time_text, '[T ]24:')
         THEN TRY_CAST(regexp_replace(create_time_text, '^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})$',
                                      '\1T00:00\2') AS TIMESTAMPTZ) END AS create_time,
    CASE WHEN regexp_matches(update_time_text,
           '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$')
          AND NOT regexp_matches(update_time_text, '[T ]24:')
         THEN TRY_CAST(regexp_replace(update_time_text, '^(\d{4}-\d{2}-\d{2})(Z|[+-]\d{2}:\d{2})$',
                                      '\1T00:00\2') AS TIMESTAMPTZ) END AS update_time
  FROM flat
),
host_ids AS (
  SELECT rtrim(CASE WHEN starts_with(workspace_url, 'https://') THEN workspace_url
                    ELSE 'https://' || workspace_url END, '/') AS request_host,
         MIN(CAST(workspace_id AS BIGINT)) AS workspace_id
  FROM workspaces WHERE workspace_url IS NOT NULL AND workspace_url <> ''
  GROUP BY 1
),
seed_named AS (
  SELECT p.*, h.workspace_id, lower(p.workspace_name) AS n
  FROM parsed p LEFT JOIN host_ids h ON h.request_host = p.request_host
),
staged_all AS (
  SELECT run_id, request_host, dashboard_id, creator_user_name, create_time, update_time, parent_path,
    lifecycle_status, workspace_name, workspace_id,
    CASE
      WHEN contains(n, '-prod-') OR ends_with(n, '-prod') OR list_contains(string_split(n, '-'), 'prod') THEN 'Production'
      WHEN contains(n, '-cat-') OR contains(n, '-test-') OR ends_with(n, '-cat') OR ends_with(n, '-test') THEN 'Test'
      WHEN contains(n, '-sit-') OR ends_with(n, '-sit') OR contains(n, 'devsit') THEN 'SIT'
      WHEN contains(n, '-dev-') OR ends_with(n, '-dev') OR starts_with(n, 'dev-') THEN 'Dev'
      ELSE 'Unclassified'
    END AS workspace_environment
  FROM seed_named
)
