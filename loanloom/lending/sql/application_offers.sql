WITH bids AS (
    SELECT o.* REPLACE (upper(repayment_type) AS repayment_type), applicant_id,
           o.status = 'pending' AND interest_rate_apr BETWEEN 0 AND 100 AS is_ranked,
           principal_amount::DOUBLE AS p, interest_rate_apr / 1200 AS r, o.term_months AS n
    FROM offers o JOIN applications a ON a.id = app_id
)
SELECT offer_id, app_id AS application_id, applicant_id, lender_id, principal_amount, currency_code,
       interest_rate_apr, term_months, repayment_type, status, created_at,
       if(is_ranked, row_number() OVER (
           PARTITION BY app_id, is_ranked ORDER BY interest_rate_apr, offer_id
       ), NULL) AS offer_rank,
       CASE WHEN p < 25 OR interest_rate_apr NOT BETWEEN 0 AND 100 OR n NOT BETWEEN 1 AND 360
                THEN NULL
            WHEN repayment_type = 'AMORTIZING' THEN if(r = 0, p, n * p * r / (1 - pow(1 + r, -n)))
            WHEN repayment_type IN ('INTEREST_ONLY', 'BULLET') THEN p * (1 + r * n)
       END * (1 + coalesce(fees_percent, 0) / 100) + coalesce(fees_flat, 0) AS total_payable
FROM bids
