-- with: listing_steps.sql
SELECT run_id, request_host, page_no, CAST(attempts AS INTEGER) AS attempts, status_code,
       CAST(records AS INTEGER) AS records, has_token, final
FROM reached
