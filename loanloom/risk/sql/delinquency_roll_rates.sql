WITH states AS (
    SELECT last_day(month) AS day, id, status
    FROM generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(month)
    JOIN loan_rows ON updated_at::DATE <= last_day(month)
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY month, id)
), buckets AS (
    SELECT day, s.id, s.status, least(coalesce(day - min(due_date), 0) // 30, 3) AS months_late,
           CASE s.status WHEN 'active'
               THEN ['CURRENT', 'DPD_30', 'DPD_60', 'DPD_90'][months_late + 1]
                         WHEN 'defaulted' THEN 'DEFAULT' ELSE 'CLOSED' END AS bucket
    FROM states s LEFT JOIN instalments i
      ON i.loan_id = s.id AND due_date < day
     AND (i.status IN ('paid', 'waived') AND coalesce(paid_at::DATE <= day, true)) IS NOT TRUE
    GROUP BY 1, 2, 3
)
SELECT a.day AS from_date, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.day, a.bucket) AS roll_rate
FROM buckets a JOIN buckets b ON b.id = a.id AND b.day = last_day(a.day + 1)
WHERE a.status = 'active' GROUP BY 1, 2, 3
