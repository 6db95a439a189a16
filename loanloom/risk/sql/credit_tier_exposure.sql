WITH banded AS (
    SELECT id, credit_score, coalesce(code, 'UNRATED') AS tier_code, risk_weight,
           default_probability
    FROM users LEFT JOIN (FROM ref_entry WHERE ref_type = 'tier')
      ON coalesce(credit_score, 0) BETWEEN min_score AND max_score
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ref_id) = 1
), debts AS (
    SELECT borrower_id AS id, count(*) AS n, sum(outstanding_balance) AS owed
    FROM loans WHERE status = 'active' GROUP BY 1
)
SELECT tier_code, count(*) AS user_count, avg(credit_score) AS avg_credit_score,
       coalesce(sum(n), 0)::BIGINT AS active_loans, coalesce(sum(owed), 0) AS exposure,
       round(exposure * risk_weight, 2) AS risk_weighted_exposure,
       round(exposure * default_probability, 2) AS expected_loss
FROM banded LEFT JOIN debts USING (id) GROUP BY tier_code, risk_weight, default_probability
