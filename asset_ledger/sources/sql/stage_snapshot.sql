-- with: listing_steps.sql
SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
       workspace_name, workspace_id, workspace_environment,
       workspace_environment = 'SIT' AS is_deprecated,
       DATE '2026-06-01' AS first_seen_date, 'API_SEED' AS source,
       TIMESTAMPTZ '2026-06-01 12:00:00+00' AS seed_timestamp
FROM staged_all WHERE run_id = 734118902337561
