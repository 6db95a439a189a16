SELECT as_of, series, code, qualifier, rate_date, rate,
       rate_date = max(rate_date) OVER (PARTITION BY as_of, series) AS in_snapshot
FROM (VALUES (DATE '2025-06-29'), (DATE '2026-02-15')) days(as_of)
JOIN market_rate ON rate_date <= as_of
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY as_of, series, code, qualifier)
