-- with: listing_steps.sql
SELECT run_id, request_host, workspace_name, CAST(pages AS INTEGER) AS pages,
       CAST(CASE WHEN failed THEN 0 ELSE records END AS BIGINT) AS records, failed,
       CAST(error_status AS INTEGER) AS error_status
FROM outcome
