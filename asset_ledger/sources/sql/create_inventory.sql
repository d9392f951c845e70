SELECT dashboard_id, creator_user_name, create_time, update_time, parent_path, lifecycle_status,
       workspace_name, workspace_id, workspace_environment, is_deprecated, first_seen_date, source,
       seed_timestamp
FROM dashboard_state
