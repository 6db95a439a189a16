SELECT l.id AS loan_id, coalesce(p.category, 'personal') AS product_category,
       upper(tier) AS credit_tier, coalesce(fx.rate, 1) AS fx_rate,
       coalesce(currency_code, 'USD') != 'USD' AND fx.rate IS NULL AS fx_missing,
       round((principal_amount * 100)::HUGEINT * 10000000
             // (fx_rate * 1000000::HUGEINT)::HUGEINT * 0.001, 2) AS amount_usd,
       coalesce(s.rate, 0) AS credit_spread_bps,
       interest_rate + credit_spread_bps / 100 AS effective_rate,
       (SELECT coalesce(max(rate), 0) FROM newest_rates
        WHERE series = 'benchmark' AND code = 'PRIME' AND qualifier = '1') AS benchmark_rate
FROM valid_loans l
JOIN (FROM users JOIN tiers USING (id, updated_at)) u ON u.id = borrower_id
LEFT JOIN products p ON p.code = product_code
LEFT JOIN newest_rates fx ON fx.series = 'fx' AND fx.qualifier = 'USD' AND fx.rate != 0
                         AND fx.code = nullif(currency_code, 'USD')
LEFT JOIN newest_rates s ON s.series = 'spread' AND s.code = upper(tier)
                        AND s.qualifier = coalesce(p.category, 'personal')
