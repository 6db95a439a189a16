-- Views over the raw tables that the other DuckDB statements build on.
-- DuckDB divides decimals as doubles. Where a quotient is rounded, the statements therefore divide
-- whole numbers to one place more than is needed, and round that.
WITH user_rows AS (SELECT DISTINCT * REPLACE (lower(role) AS role) FROM app_user),
users AS (FROM user_rows QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)),
valid_user_rows AS (
    SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM user_rows
    WHERE trim(email, ' ') != '' AND role IN ('borrower', 'lender', 'admin')
      AND coalesce(credit_score, 300) BETWEEN 300 AND 850
),
valid_users AS (FROM valid_user_rows SEMI JOIN users USING (id, updated_at)),
tiers AS (
    SELECT id, updated_at,
           CASE WHEN credit_score IS NULL THEN 'NO_SCORE' WHEN credit_score >= 750 THEN 'Excellent'
                WHEN credit_score >= 650 THEN 'Good' WHEN credit_score >= 550 THEN 'Fair'
                ELSE 'Poor' END AS tier
    FROM user_rows
),
loan_rows AS (SELECT DISTINCT * REPLACE (lower(status) AS status) FROM loan),
loans AS (FROM loan_rows QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)),
valid_loan_rows AS (
    SELECT *, coalesce(created_at, disbursed_at, '1970-01-01')::DATE AS loan_day FROM loan_rows
    WHERE borrower_id IN (SELECT id FROM app_user) AND principal_amount > 0 AND term_months > 0
      AND interest_rate BETWEEN 0 AND 100
      AND status IN ('pending', 'approved', 'rejected', 'withdrawn',
                     'active', 'paid_off', 'defaulted', 'cancelled')
),
valid_loans AS (FROM valid_loan_rows SEMI JOIN loans USING (id, updated_at)),
applications AS (SELECT * REPLACE (lower(status) AS status) FROM loan_application),
open_applications AS (FROM applications WHERE status IN ('pending', 'submitted', 'under_review')),
offers AS (SELECT * REPLACE (lower(status) AS status) FROM loan_offer),
instalments AS (SELECT * REPLACE (lower(status) AS status) FROM repayment_schedule),
payments AS (SELECT DISTINCT * REPLACE (lower(status) AS status) FROM payment),
posted AS (FROM payments WHERE status = 'posted'),
earnings AS (
    SELECT p.created_at, l.lender_id, l.borrower_id, l.product_code,
           coalesce(p.amount::DECIMAL(25, 2) * l.interest_rate * 0.01, 0) AS interest,
           coalesce(p.amount::DECIMAL(25, 2) * o.fees_percent * 0.01, 0) AS fee
    FROM posted p JOIN loans l ON l.id = p.loan_id LEFT JOIN offers o ON o.offer_id = l.offer_id
),
ledger AS (
    SELECT DISTINCT * REPLACE (lower(transaction_type) AS transaction_type) FROM transaction_ledger
),
audit AS (SELECT DISTINCT * REPLACE (lower(action) AS action) FROM audit_log),
ops AS (
    SELECT DISTINCT * REPLACE (lower(outcome) AS outcome, lower(step_type) AS step_type)
    FROM ops_event
),
products AS (FROM ref_entry WHERE ref_type = 'product'),
regions AS (FROM ref_entry WHERE ref_type = 'region'),
newest_rates AS (FROM market_rate QUALIFY rate_date = max(rate_date) OVER (PARTITION BY series))
