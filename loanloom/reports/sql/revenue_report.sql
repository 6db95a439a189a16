WITH spans AS (
    SELECT n::INT AS bucket_no, DATE '2025-02-15' + greatest(bucket_no - 1, 0) * 30 AS period_start,
           if(n = 0, TIMESTAMP '2026-02-15 00:00:00.000001', period_start + 30) AS period_end
    FROM range(13) buckets(n)
)
SELECT bucket_no, period_start, coalesce(round(sum(interest), 2), 0) AS interest_revenue,
       coalesce(round(sum(fee), 2), 0) AS fee_revenue,
       interest_revenue + fee_revenue AS total_revenue
FROM spans LEFT JOIN earnings ON created_at >= period_start AND created_at < period_end
GROUP BY 1, 2
