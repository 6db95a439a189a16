SELECT coalesce(currency, 'USD') AS currency,
       CASE WHEN balance IS NULL THEN 'unknown' WHEN balance >= 5000 THEN 'high'
            WHEN balance >= 1000 THEN 'medium' ELSE 'low' END AS band,
       count(*) AS wallet_count, coalesce(sum(balance), 0) AS available_balance,
       sum(w.hold_balance) AS hold_balance, available_balance + sum(w.hold_balance) AS total_balance
FROM wallet_account w GROUP BY 1, 2
