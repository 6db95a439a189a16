SELECT id AS user_id, email, full_name, role, phone, left(address, 20) AS address_preview,
       replace(tier, 'NO_SCORE', 'Poor') AS credit_rating, is_active, created_at
FROM users JOIN tiers USING (id, updated_at)
ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 5
