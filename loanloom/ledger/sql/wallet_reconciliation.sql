WITH implied AS (
    SELECT wallet_id, count(*) AS entries,
           coalesce(first(balance_before ORDER BY created_at, id), 0) + sum(amount)
               AS ledger_balance
    FROM ledger GROUP BY 1
)
SELECT coalesce(id, wallet_id) AS wallet_id, coalesce(entries, 0) AS entries,
       if(id IS NULL, NULL, coalesce(balance, 0)) AS stored_balance, ledger_balance,
       stored_balance - ledger_balance AS difference,
       CASE WHEN id IS NULL THEN 'no_wallet' WHEN ledger_balance IS NULL THEN 'no_entries'
            WHEN difference = 0 THEN 'balanced' ELSE 'drift' END AS result
FROM wallet_account FULL JOIN implied ON id = implied.wallet_id
