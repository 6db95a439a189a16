SELECT id AS user_id, email,
       CASE WHEN closed_at IS NOT NULL THEN 'closed' WHEN is_active IS FALSE THEN 'suspended'
            ELSE 'active' END AS status,
       closed_at
FROM users LEFT JOIN (
    SELECT record_id AS id, min(created_at) AS closed_at
    FROM audit WHERE action = 'delete_requested' GROUP BY 1
) USING (id)
