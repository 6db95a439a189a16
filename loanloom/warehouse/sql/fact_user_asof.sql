WITH versions AS (
    SELECT id, updated_at, credit_score, tier FROM valid_user_rows JOIN tiers USING (id, updated_at)
), linked AS (
    SELECT l.id AS loan_id, borrower_id, coalesce(created_at, disbursed_at)::DATE AS loan_date,
           arg_max(v, v.updated_at) FILTER (
               v.updated_at::DATE <= coalesce(created_at, disbursed_at)::DATE) AS earlier,
           arg_max(v, v.updated_at) AS latest
    FROM loans l LEFT JOIN versions v ON v.id = borrower_id GROUP BY 1, 2, 3
)
SELECT loan_id, borrower_id, loan_date,
       earlier.credit_score AS score_then, coalesce(earlier.tier, 'UNKNOWN') AS tier_then,
       latest.credit_score AS score_now, coalesce(latest.tier, 'UNKNOWN') AS tier_now
FROM linked
