SELECT id AS loan_id, l.status, o.offer_id IS NOT NULL AS has_offer,
       if(has_offer, o.principal_amount, l.principal_amount) AS principal_amount,
       if(has_offer, interest_rate_apr, l.interest_rate) AS interest_rate,
       if(has_offer, o.term_months, l.term_months) AS term_months,
       CASE WHEN coalesce(o.term_months, l.term_months) IS NULL THEN 'unknown'
            WHEN coalesce(o.term_months, l.term_months) > 24 THEN 'long'
            WHEN coalesce(o.term_months, l.term_months) > 6 THEN 'medium'
            ELSE 'short' END AS term_category,
       repayment_type, coalesce(fees_percent, 0) AS fees_percent,
       has_offer AND (l.principal_amount IS DISTINCT FROM o.principal_amount
                      OR l.interest_rate IS DISTINCT FROM interest_rate_apr
                      OR l.term_months IS DISTINCT FROM o.term_months) AS terms_differ
FROM loans l LEFT JOIN offers o ON o.offer_id = l.offer_id
