WITH pointers AS (
    SELECT 'wallet_account.user_id' AS foreign_key, user_id AS target,
           user_id IN (SELECT id FROM users) AS found FROM wallet_account
    UNION ALL SELECT 'loan_application.applicant_id', applicant_id,
                     applicant_id IN (SELECT id FROM users) FROM applications
    UNION ALL SELECT 'loan.borrower_id', borrower_id, borrower_id IN (SELECT id FROM users)
              FROM loans
    UNION ALL SELECT 'loan.lender_id', lender_id, lender_id IN (SELECT id FROM users) FROM loans
    UNION ALL SELECT 'loan_offer.app_id', app_id, app_id IN (SELECT id FROM applications)
              FROM offers
    UNION ALL SELECT 'loan.application_id', application_id,
                     application_id IN (SELECT id FROM applications) FROM loans
    UNION ALL SELECT 'loan.offer_id', offer_id, offer_id IN (SELECT offer_id FROM offers) FROM loans
    UNION ALL SELECT 'repayment_schedule.loan_id', loan_id,
                     loan_id IN (SELECT id FROM loans) FROM instalments
    UNION ALL SELECT 'payment.loan_id', loan_id, loan_id IN (SELECT id FROM loans) FROM payments
    UNION ALL SELECT 'transaction_ledger.loan_id', loan_id,
                     loan_id IN (SELECT id FROM loans) FROM ledger
    UNION ALL SELECT 'payment.from_account_id', from_account_id,
                     from_account_id IN (SELECT id FROM wallet_account) FROM payments
    UNION ALL SELECT 'payment.to_account_id', to_account_id,
                     to_account_id IN (SELECT id FROM wallet_account) FROM payments
    UNION ALL SELECT 'transaction_ledger.wallet_id', wallet_id,
                     wallet_id IN (SELECT id FROM wallet_account) FROM ledger
), foreign_keys AS (
    SELECT unnest([
        'wallet_account.user_id', 'loan_application.applicant_id', 'loan.borrower_id',
        'loan.lender_id', 'loan_offer.app_id', 'loan.application_id', 'loan.offer_id',
        'repayment_schedule.loan_id', 'payment.loan_id', 'transaction_ledger.loan_id',
        'payment.from_account_id', 'payment.to_account_id', 'transaction_ledger.wallet_id'
    ]) AS foreign_key
)
SELECT foreign_key, count(target) FILTER (found) AS matched_rows,
       count(pointers.foreign_key) - count(target) AS null_rows,
       count(target) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT target) FILTER (NOT found) AS missing_parents
FROM foreign_keys LEFT JOIN pointers USING (foreign_key) GROUP BY 1
