SELECT id AS wallet_id, 'missing_currency' AS problem, user_id, currency,
       NULL::BIGINT AS first_wallet_id
FROM wallet_account WHERE currency IS NULL
UNION ALL
SELECT id, 'unsupported_currency', user_id, currency, NULL FROM wallet_account
WHERE currency IS NOT NULL
  AND lower(currency) NOT IN (SELECT lower(code) FROM ref_entry WHERE ref_type = 'currency')
UNION ALL
SELECT id, 'duplicate_currency', user_id, currency,
       first(id) OVER (PARTITION BY user_id, lower(currency) ORDER BY created_at NULLS LAST, id)
           AS first_id
FROM wallet_account WHERE currency IS NOT NULL QUALIFY id != first_id
