WITH best AS (
    FROM offers WHERE status = 'pending' AND interest_rate_apr BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY interest_rate_apr, offer_id) = 1
)
SELECT a.id AS application_id, applicant_id, amount, a.term_months, risk_band, a.created_at,
       credit_score, coalesce(lower(kyc.status), 'none') AS kyc_status,
       (SELECT count(*) FROM offers o WHERE o.app_id = a.id) AS offer_count,
       (SELECT count(*) FROM offers o WHERE o.app_id = a.id AND o.status = 'pending')
           AS pending_offers,
       best.offer_id AS best_offer_id, best.interest_rate_apr AS best_apr
FROM open_applications a LEFT JOIN users u ON u.id = applicant_id LEFT JOIN best ON app_id = a.id
