WITH states AS (
    SELECT last_day(month) AS snapshot_date, id, status
    FROM generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(month)
    JOIN loan_rows ON updated_at::DATE <= last_day(month)
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY month, id)
)
SELECT snapshot_date, s.id AS loan_id,
       coalesce(snapshot_date - min(due_date), 0)::INT AS days_past_due,
       if(s.status = 'defaulted', 'DEFAULT',
          ['CURRENT', 'DPD_30', 'DPD_60', 'DPD_90'][least(days_past_due // 30, 3) + 1]) AS bucket
FROM states s LEFT JOIN instalments i
  ON i.loan_id = s.id AND due_date < snapshot_date
 AND (i.status IN ('paid', 'waived') AND coalesce(paid_at::DATE <= snapshot_date, true)) IS NOT TRUE
WHERE s.status IN ('active', 'defaulted')
GROUP BY snapshot_date, s.id, s.status
