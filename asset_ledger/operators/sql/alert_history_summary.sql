WITH ordered AS (
  SELECT e.*,
    SUM(CASE WHEN status = 'TRIGGERED' THEN 0 ELSE 1 END)
      OVER (PARTITION BY alert_name ORDER BY evaluated_at, evaluation_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM alert_evaluations e
),
streaks AS (
  SELECT alert_name, island, COUNT(*) FILTER (WHERE status = 'TRIGGERED') AS streak
  FROM ordered GROUP BY alert_name, island
)
SELECT e.alert_name,
  CAST(COUNT(*) AS BIGINT) AS evaluations,
  CAST(COUNT(*) FILTER (WHERE status = 'TRIGGERED') AS BIGINT) AS triggered,
  CAST(COUNT(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS errors,
  CAST((SELECT MAX(streak) FROM streaks s WHERE s.alert_name = e.alert_name) AS BIGINT) AS longest_streak,
  MIN(evaluated_at) AS first_at, MAX(evaluated_at) AS last_at
FROM alert_evaluations e GROUP BY e.alert_name
