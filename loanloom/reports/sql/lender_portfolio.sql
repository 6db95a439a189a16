SELECT lender_id, coalesce(sum(principal_amount), 0) AS total_invested,
       count(*) FILTER (status = 'active') AS active_loans,
       coalesce(sum(principal_amount) FILTER (status = 'active'), 0) AS pending_payments,
       coalesce(earned, 0) AS total_earned,
       count(*) FILTER (status = 'defaulted') / count(*) AS default_rate,
       if(total_invested > 0, 100 * total_earned / total_invested, 0) AS average_return
FROM loans
LEFT JOIN (SELECT lender_id, round(sum(interest), 2) AS earned FROM earnings GROUP BY 1)
    USING (lender_id)
WHERE lender_id IS NOT NULL GROUP BY lender_id, earned
