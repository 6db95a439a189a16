SELECT (SELECT count(*) FROM users) AS total_users,
       count(*) FILTER (status = 'active') AS active_loans,
       (SELECT count(*) FROM applications WHERE status = 'pending') AS pending_applications,
       coalesce(sum(principal_amount), 0) AS total_loan_volume,
       (SELECT coalesce(round(sum(interest), 2), 0) FROM earnings WHERE created_at >= '2026-02-01')
           AS revenue_this_month,
       coalesce(avg(if(status = 'defaulted', 1, 0)), 0) AS default_rate
FROM loans
