SELECT id AS entry_id, wallet_id, lag(id) OVER w AS previous_id,
       balance_after - balance_before - amount AS sum_error,
       balance_before - lag(balance_after) OVER w AS chain_error
FROM ledger WINDOW w AS (PARTITION BY wallet_id ORDER BY created_at, id)
QUALIFY sum_error != 0 OR chain_error != 0
