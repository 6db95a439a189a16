SELECT wallet_id, (row_number() OVER (w ORDER BY created_at DESC, id DESC))::INT AS recency,
       id AS entry_id, transaction_type, amount, created_at, count(*) OVER w AS total_count
FROM ledger WINDOW w AS (PARTITION BY wallet_id) QUALIFY recency <= 50
