WITH extracted AS (
    SELECT id, run_date, max(updated_at) AS updated_at
    FROM loan JOIN (VALUES
        (DATE '1970-01-01', DATE '2025-01-01'), (DATE '2025-01-01', DATE '2025-10-01'),
        (DATE '2025-10-01', DATE '2026-02-15')
    ) runs(last_run, run_date) ON updated_at >= last_run AND updated_at < run_date
    WHERE updated_at > '1970-01-01'
    GROUP BY ALL
)
SELECT id AS loan_id, run_date, status, principal_amount, outstanding_balance, updated_at
FROM valid_loan_rows JOIN extracted USING (id, updated_at)
WHERE EXISTS (
    FROM app_user u
    WHERE u.id = borrower_id AND u.updated_at > '1970-01-01' AND u.updated_at < run_date
)
QUALIFY run_date = min(run_date) OVER (PARTITION BY id)
