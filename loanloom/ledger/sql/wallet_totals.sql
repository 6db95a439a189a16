SELECT id AS wallet_id, user_id, coalesce(currency, 'USD') AS currency, lower(status) AS status,
       CASE WHEN balance IS NULL THEN 'unknown' WHEN balance >= 5000 THEN 'high'
            WHEN balance >= 1000 THEN 'medium' ELSE 'low' END AS band,
       coalesce(balance, 0) AS available_balance, hold_balance,
       available_balance + hold_balance AS total_balance
FROM wallet_account
