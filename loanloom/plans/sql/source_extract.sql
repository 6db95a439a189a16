WITH changes AS (
    SELECT 'app_user' AS table_name, updated_at AS changed FROM app_user
    UNION ALL SELECT 'loan', updated_at FROM loan
    UNION ALL SELECT 'loan_application', updated_at FROM loan_application
    UNION ALL SELECT 'transaction_ledger', created_at FROM transaction_ledger
    UNION ALL SELECT 'repayment_schedule', created_at FROM repayment_schedule
    UNION ALL SELECT unnest(['app_user', 'loan', 'loan_application', 'transaction_ledger',
                             'repayment_schedule']), NULL
), taken AS (
    SELECT 'full' AS mode, * FROM changes
    UNION ALL SELECT 'incremental', table_name, if(changed > '2026-01-01', changed, NULL)
              FROM changes
)
SELECT mode, table_name, 'transaction_db' AS source_system, count(changed) AS row_count,
       coalesce(max(changed), '2026-01-01') AS next_watermark
FROM taken GROUP BY ALL
UNION ALL
SELECT unnest(['full', 'incremental']), 'ref_entry', 'reference_db', count(*), NULL FROM ref_entry
UNION ALL
SELECT unnest(['full', 'incremental']), 'market_rate', 'market_db', count(*), NULL FROM newest_rates
