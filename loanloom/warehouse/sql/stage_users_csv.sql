SELECT 1 AS run_id, id AS user_id, email, full_name, role, credit_score, region_code,
       (is_active IS TRUE)::INT AS is_active, updated_at
FROM app_user
