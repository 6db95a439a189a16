WITH requested AS (
    SELECT id, EXISTS (FROM applications WHERE applicant_id = users.id)
               OR EXISTS (FROM loans WHERE borrower_id = users.id) AS is_restricted
    FROM users WHERE id IN (SELECT record_id FROM audit WHERE action = 'delete_requested')
), gone AS (SELECT id FROM requested WHERE NOT is_restricted),
gone_wallets AS (SELECT id FROM wallet_account WHERE user_id IN (FROM gone))
SELECT 'app_user' AS table_name, id AS record_id,
       if(is_restricted, 'restricted', 'deleted') AS effect
FROM requested
UNION ALL SELECT 'wallet_account', id, 'deleted' FROM gone_wallets
UNION ALL SELECT 'transaction_ledger', id, 'deleted' FROM ledger
          WHERE wallet_id IN (FROM gone_wallets)
UNION ALL SELECT 'loan', id, 'set_null' FROM loans WHERE lender_id IN (FROM gone)
UNION ALL SELECT 'loan_application', id, 'set_null' FROM applications
          WHERE reviewed_by IN (FROM gone)
UNION ALL SELECT 'audit_log', id, 'set_null' FROM audit WHERE user_id IN (FROM gone)
