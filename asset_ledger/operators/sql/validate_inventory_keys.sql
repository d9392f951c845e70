SELECT dashboard_id, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM dashboard_state GROUP BY dashboard_id
HAVING COUNT(*) > 1 OR dashboard_id IS NULL
