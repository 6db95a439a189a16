SELECT id AS entry_id, wallet_id, row_number() OVER w AS entry_no,
       sum(amount) OVER w AS net_to_date,
       balance_after - coalesce(first_value(balance_before) OVER w, 0) - net_to_date AS drift
FROM ledger WINDOW w AS (PARTITION BY wallet_id ORDER BY created_at, id)
