WITH taken AS (
    SELECT id, updated_at >= '2025-07-01' AS is_second, max(updated_at) AS updated_at
    FROM app_user GROUP BY 1, 2
)
SELECT id AS user_id, email, full_name, role, credit_score, tier AS credit_tier, region_code,
       is_active,
       if(bool_and(is_second) OVER w, '2026-02-15', '2025-07-01')::DATE AS effective_date,
       CASE WHEN count(*) OVER w = 2 THEN 'updated' WHEN is_second THEN 'inserted'
            ELSE 'untouched' END AS last_action
FROM valid_user_rows JOIN taken USING (id, updated_at) JOIN tiers USING (id, updated_at)
WINDOW w AS (PARTITION BY id)
QUALIFY updated_at = max(updated_at) OVER w
