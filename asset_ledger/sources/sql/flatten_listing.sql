-- with: listing_steps.sql
SELECT run_id, request_host, page_no, position, dashboard_id, creator_user_name, parent_path,
       lifecycle_status, create_time_text, update_time_text
FROM flat
