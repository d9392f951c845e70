SELECT workspace_environment, lifecycle_status, source,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT dashboard_id) AS BIGINT) AS dashboards
FROM dashboard_state GROUP BY ALL
