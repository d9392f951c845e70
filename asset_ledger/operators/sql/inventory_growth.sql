SELECT strftime(first_seen_date, '%Y-%m') AS month, source, workspace_environment,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT dashboard_id) AS BIGINT) AS dashboards,
       CAST(COUNT(*) FILTER (WHERE lifecycle_status = 'ACTIVE') AS BIGINT) AS active
FROM dashboard_state GROUP BY ALL
