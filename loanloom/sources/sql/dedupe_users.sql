SELECT id, email, full_name, role, credit_score, region_code, is_active, created_at, updated_at,
       first_updated_at, versions, repeats_dropped
FROM users JOIN (
    SELECT id, min(updated_at) AS first_updated_at,
           count(DISTINCT updated_at) AS versions, count(*) - versions AS repeats_dropped
    FROM app_user GROUP BY id
) USING (id)
