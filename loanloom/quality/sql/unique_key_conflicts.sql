SELECT key_name, lower(trim(held, ' ')) AS key_value, count(DISTINCT id) AS record_count,
       min(id) AS first_id, max(id) AS last_id
FROM (SELECT 'email' AS key_name, email AS held, id FROM users
      UNION ALL SELECT 'account_number', account_number, id FROM wallet_account
      UNION ALL SELECT 'reference_number', reference_number, id FROM transaction_ledger)
WHERE key_value != ''
GROUP BY 1, 2 HAVING record_count > 1
