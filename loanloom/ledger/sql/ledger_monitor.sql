SELECT e.id AS entry_id, wallet_id, coalesce(w.user_id, 0) AS user_id,
       coalesce(full_name, 'Unknown') AS user_name, amount, currency, description, e.created_at
FROM ledger e LEFT JOIN wallet_account w ON w.id = wallet_id LEFT JOIN users u ON u.id = w.user_id
