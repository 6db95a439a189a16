WITH periods(period, since) AS (VALUES
    ('daily', DATE '2026-02-14'), ('weekly', '2026-02-09'), ('monthly', '2026-02-01'),
    ('quarterly', '2026-01-01'), ('yearly', '2026-01-01'), ('last_30_days', '2026-01-16')
)
SELECT period, count(id) AS total_loans_originated,
       coalesce(sum(principal_amount), 0) AS total_loan_volume,
       coalesce(total_loan_volume / nullif(count(id), 0), 0) AS average_loan_size,
       (SELECT coalesce(avg(if(status = 'defaulted', 1, 0)), 0) FROM loans) AS default_rate,
       (SELECT coalesce(round(sum(interest), 2), 0) FROM earnings e
        WHERE e.created_at BETWEEN since AND DATE '2026-02-15') AS revenue_generated,
       (SELECT count(*) FROM users WHERE is_active) AS active_users,
       (SELECT count(*) FROM users u WHERE u.created_at BETWEEN since AND DATE '2026-02-15')
           AS new_registrations
FROM periods LEFT JOIN loans ON disbursed_at BETWEEN since AND DATE '2026-02-15'
GROUP BY period, since
