SELECT u.id AS lender_id, a.id AS application_id, amount,
       sum(amount) OVER (PARTITION BY u.id ORDER BY a.created_at, a.id) AS running_total
FROM users u JOIN open_applications a
  ON applicant_id != u.id AND amount <= coalesce(auto_lending.max_per_loan, 1000)
 AND risk_band <= coalesce(auto_lending.min_grade, 'B')
WHERE auto_lending.enabled AND amount > 0 AND risk_band IN ('A', 'B', 'C', 'D', 'E')
  AND coalesce(auto_lending.min_grade, 'B') IN ('A', 'B', 'C', 'D', 'E')
QUALIFY running_total <= coalesce(auto_lending.max_total, 10000)
