WITH rows AS (
  SELECT run_id, request_host, page_no, attempt, status_code, retry_after, fetched_at,
    CASE WHEN status_code = 429
          AND attempt < MAX(attempt) OVER (PARTITION BY run_id, request_host, page_no)
         THEN COALESCE(TRY_CAST(retry_after AS DOUBLE), pow(2.0, attempt - 1)) ELSE 0.0 END AS wait
  FROM listing_pages
)
SELECT run_id, request_host, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE status_code = 429) AS BIGINT) AS rate_limited,
       CAST(SUM(wait) AS DOUBLE) AS wait_seconds,
       (epoch_us(MAX(fetched_at)) - epoch_us(MIN(fetched_at))) / 1e6 AS elapsed_seconds
FROM rows GROUP BY run_id, request_host
