WITH updates AS (
    SELECT *, if(table_name = 'loan', '$.outstanding_balance', '$.balance') AS member
    FROM audit
    WHERE action = 'update' AND table_name IN ('wallet_account', 'loan')
      AND created_at >= '2026-01-16'
)
SELECT id AS audit_id, table_name, record_id, user_id, created_at,
       try_cast(try_cast(old_values AS JSON) ->> member AS DECIMAL(15, 2)) AS old_balance,
       try_cast(try_cast(new_values AS JSON) ->> member AS DECIMAL(15, 2)) AS new_balance,
       new_balance - old_balance AS balance_change
FROM updates
