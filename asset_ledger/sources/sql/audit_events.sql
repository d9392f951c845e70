SELECT event_id, request_params['dashboard_id'] AS dashboard_id, user_identity.email AS user_email,
       CAST(workspace_id AS BIGINT) AS workspace_id, action_name, event_time
FROM audit_log
