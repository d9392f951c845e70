WITH ordered AS (
  SELECT e.*, lag(status) OVER (PARTITION BY alert_name ORDER BY evaluated_at, evaluation_id) AS prev
  FROM alert_evaluations e
),
notifying AS (
  SELECT o.evaluation_id, o.alert_name, o.evaluated_at, r.subscribers
  FROM ordered o JOIN alert_rules r ON r.alert_name = o.alert_name
  WHERE o.status = 'TRIGGERED'
    AND (r.policy = 'always' OR (r.policy = 'once' AND (o.prev IS NULL OR o.prev <> 'TRIGGERED')))
)
SELECT DISTINCT evaluation_id, alert_name, evaluated_at, unnest(subscribers) AS recipient
FROM notifying
