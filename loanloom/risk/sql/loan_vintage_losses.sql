WITH defaults AS (
    SELECT id, updated_at AS defaulted_at, greatest(coalesce(outstanding_balance, 0), 0) AS loss
    FROM loan_rows WHERE status = 'defaulted'
    QUALIFY updated_at = min(updated_at) OVER (PARTITION BY id)
), aged AS (
    SELECT date_trunc('month', disbursed_at)::DATE AS cohort_month, principal_amount, defaulted_at,
           loss, unnest(range(datediff('month', cohort_month, DATE '2026-02-01')))::INT AS age
    FROM loans LEFT JOIN defaults USING (id)
    WHERE principal_amount > 0 AND disbursed_at < '2026-02-01'
)
SELECT cohort_month, age AS months_on_book, count(*) AS loans, sum(principal_amount) AS principal,
       count(*) FILTER (defaulted_at < cohort_month + to_months(age + 1)) AS defaulted_loans,
       coalesce(sum(loss) FILTER (defaulted_at < cohort_month + to_months(age + 1)), 0)
           AS total_losses,
       defaulted_loans / count(*) AS default_rate, total_losses / principal AS loss_rate
FROM aged GROUP BY cohort_month, age
