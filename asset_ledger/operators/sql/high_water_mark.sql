SELECT COALESCE(MAX(seed_timestamp) FILTER (WHERE source = 'AUDIT_LOG'),
                TIMESTAMPTZ '2025-09-05 00:00:00+00') AS mark
FROM dashboard_state
