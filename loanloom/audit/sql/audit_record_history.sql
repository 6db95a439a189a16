SELECT table_name, record_id, count(*) OVER w AS entries, count(DISTINCT user_id) OVER w AS actors,
       min(created_at) OVER w AS first_at, created_at AS last_at, user_id AS last_user_id,
       action AS last_action, old_values AS previous_values, new_values AS current_values
FROM audit WHERE table_name IS NOT NULL AND record_id IS NOT NULL
WINDOW w AS (PARTITION BY table_name, record_id)
QUALIFY row_number() OVER (w ORDER BY created_at DESC, id DESC) = 1
