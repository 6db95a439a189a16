-- Leaves out loan_id.
WITH screened AS (
    SELECT r.id AS request_id, record_id, r.created_at, app_id, applicant_id, lender_id,
           principal_amount, fees_flat, o.term_months,
           CASE WHEN o.offer_id IS NULL THEN 'offer_not_found'
                WHEN o.status != 'pending' THEN 'not_pending'
                WHEN a.id IS NULL THEN 'no_application'
                WHEN principal_amount < 25 OR interest_rate_apr NOT BETWEEN 0 AND 100
                     OR o.term_months NOT BETWEEN 1 AND 360 THEN 'invalid_terms'
                WHEN o.offer_id IN (SELECT offer_id FROM loan)
                     OR a.id IN (SELECT application_id FROM loan) THEN 'loan_exists' END AS fault
    FROM audit r LEFT JOIN offers o ON o.offer_id = record_id
    LEFT JOIN applications a ON a.id = app_id
    WHERE action = 'accept_requested'
), made AS (
    SELECT request_id, 'originated' AS outcome, applicant_id AS borrower_id, lender_id,
           principal_amount, coalesce(fees_flat, 0) AS origination_fee,
           DATE '2026-02-15' AS start_date,
           (start_date + to_months(term_months))::DATE AS maturity_date
    FROM screened WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY created_at, request_id) = 1
)
SELECT request_id, record_id AS offer_id, coalesce(fault, outcome, 'loan_exists') AS outcome,
       made.* EXCLUDE (request_id, outcome)
FROM screened LEFT JOIN made USING (request_id)
