SELECT count(*) AS total_wallets, count(users.id) AS wallets_with_valid_users
FROM wallet_account LEFT JOIN users ON users.id = user_id
