WITH spans AS (
    SELECT *,
           lead(updated_at::DATE, 1, 'infinity') OVER (PARTITION BY id ORDER BY updated_at) AS until
    FROM loan_rows
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, count(id) AS total_loans,
       count(*) FILTER (status = 'active') AS active_loans,
       count(*) FILTER (status = 'defaulted') AS loans_defaulted,
       coalesce(sum(principal_amount), 0) AS total_principal,
       coalesce(sum(outstanding_balance) FILTER (status = 'active'), 0) AS total_outstanding,
       coalesce(round(loans_defaulted * 100000 // nullif(total_loans, 0) * 0.00001, 4), 0)
           AS default_rate
FROM generate_series(DATE '2024-01-01', DATE '2026-02-14', INTERVAL 1 DAY) days(d)
LEFT JOIN spans ON updated_at::DATE <= d::DATE AND d::DATE < until
GROUP BY d
