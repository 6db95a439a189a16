SELECT id AS loan_id, borrower_id, principal_amount, outstanding_balance, status, updated_at,
       first_updated_at, first_status, versions, repeats_dropped
FROM loans JOIN (
    SELECT id, min(updated_at) AS first_updated_at,
           first(lower(status) ORDER BY updated_at) AS first_status,
           count(DISTINCT updated_at) AS versions, count(*) - versions AS repeats_dropped
    FROM loan GROUP BY id
) USING (id)
