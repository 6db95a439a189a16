SELECT pay_id, currency_code, amount, rate_date,
       if(currency_code = 'USD', 1, rate)::DECIMAL(15, 6) AS fx_rate,
       round((amount * 100)::HUGEINT * 10000000 // (fx_rate * 1000000::HUGEINT)::HUGEINT * 0.001, 2)
           AS amount_usd
FROM payments ASOF LEFT JOIN (
    FROM market_rate WHERE series = 'fx' AND qualifier = 'USD' AND rate > 0 AND code != 'USD'
) ON code = currency_code AND created_at::DATE >= rate_date
