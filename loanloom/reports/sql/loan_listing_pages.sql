SELECT l.id AS loan_id, ceil(row_number() OVER w / 20)::BIGINT AS page,
       (row_number() OVER w - (page - 1) * 20)::INT AS page_position,
       borrower_id, email AS borrower_email, principal_amount, interest_rate, term_months,
       l.created_at, count(*) OVER () AS total_count, ceil(total_count / 20)::BIGINT AS total_pages,
       page != 1 AS has_prev, page != total_pages AS has_next
FROM loans l JOIN users u ON u.id = borrower_id WHERE status = 'active'
WINDOW w AS (ORDER BY l.created_at DESC NULLS LAST, l.id DESC)
