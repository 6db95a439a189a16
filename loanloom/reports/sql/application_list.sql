SELECT id AS application_id, applicant_id, amount AS amount_requested, currency_code, term_months,
       status, regexp_replace(coalesce(purpose, ''), '(?s)^(.{50}).+', '\1...') AS label,
       purpose, created_at, updated_at
FROM applications
