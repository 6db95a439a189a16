SELECT 'app_user' AS table_name, count(*) AS row_count, count(DISTINCT id) AS record_count
FROM app_user
UNION ALL SELECT 'wallet_account', count(*), count(DISTINCT id) FROM wallet_account
UNION ALL SELECT 'loan_application', count(*), count(DISTINCT id) FROM loan_application
UNION ALL SELECT 'loan_offer', count(*), count(DISTINCT offer_id) FROM loan_offer
UNION ALL SELECT 'loan', count(*), count(DISTINCT id) FROM loan
UNION ALL SELECT 'repayment_schedule', count(*), count(DISTINCT id) FROM repayment_schedule
UNION ALL SELECT 'payment', count(*), count(DISTINCT pay_id) FROM payment
UNION ALL SELECT 'transaction_ledger', count(*), count(DISTINCT id) FROM transaction_ledger
UNION ALL SELECT 'audit_log', count(*), count(DISTINCT id) FROM audit_log
UNION ALL SELECT 'ops_event', count(*), count(DISTINCT event_id) FROM ops_event
UNION ALL SELECT 'ref_entry', count(*), count(DISTINCT ref_id) FROM ref_entry
UNION ALL SELECT 'market_rate', count(*), count(DISTINCT rate_id) FROM market_rate
UNION ALL SELECT 'gateway_entry', count(*), count(DISTINCT id) FROM gateway_entry
UNION ALL SELECT 'fraud_case', count(*), count(DISTINCT case_id) FROM fraud_case
