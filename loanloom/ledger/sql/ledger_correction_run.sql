WITH decided AS (FROM payments WHERE status IN ('posted', 'failed')),
sides AS (
    SELECT pay_id, from_account_id AS wallet_id FROM decided
    UNION SELECT pay_id, to_account_id FROM decided
    UNION SELECT pay_id, wallet_id FROM ledger
), compared AS (
    SELECT pay_id, wallet_id,
           if(status = 'posted', p.amount, 0)
               * ((wallet_id = to_account_id)::INT - (wallet_id = from_account_id)::INT)
               AS expected,
           (SELECT coalesce(sum(e.amount), 0) FROM ledger e
            WHERE e.pay_id = p.pay_id AND e.wallet_id = sides.wallet_id) AS booked
    FROM sides JOIN decided p USING (pay_id)
)
SELECT compared.*, expected - booked AS adjustment,
       if(bool_or(id IS NULL) OVER (PARTITION BY pay_id), 'held', 'adjusted') AS outcome
FROM compared LEFT JOIN wallet_account ON id = wallet_id
WHERE expected != booked
