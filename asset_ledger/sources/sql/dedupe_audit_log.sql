SELECT DISTINCT ON (event_id) * FROM audit_log
