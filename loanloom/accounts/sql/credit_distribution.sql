SELECT tier AS credit_tier, floor(credit_score / 50)::BIGINT * 50 AS score_from,
       count(*) AS user_count, count(*) FILTER (role = 'borrower') AS borrowers
FROM users JOIN tiers USING (id, updated_at) GROUP BY 1, 2
