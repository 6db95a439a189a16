SELECT d::DATE AS activity_date,
       (SELECT count(*) FROM users WHERE created_at::DATE = d) AS new_users,
       (SELECT count(*) FROM loan_application WHERE created_at::DATE = d) AS applications,
       (SELECT count(*) FROM loans WHERE created_at::DATE = d) AS loans_originated,
       (SELECT coalesce(sum(principal_amount), 0) FROM loans WHERE created_at::DATE = d)
           AS amount_originated,
       (SELECT count(loan_id) FROM posted WHERE created_at::DATE = d) AS repayments,
       (SELECT coalesce(sum(amount), 0) FROM posted
        WHERE created_at::DATE = d AND loan_id IS NOT NULL) AS payments_received
FROM generate_series(DATE '2024-01-01', DATE '2026-02-14', INTERVAL 1 DAY) days(d)
