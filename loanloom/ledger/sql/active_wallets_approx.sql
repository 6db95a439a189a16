-- Leaves out daily_wallets, monthly_wallets.
SELECT created_at::DATE AS activity_date, count(*) AS entries FROM ledger GROUP BY 1
