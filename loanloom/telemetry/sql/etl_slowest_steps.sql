WITH timed AS (
    SELECT operation AS step_name, (duration_seconds * 100)::HUGEINT * 1000 AS scaled,
           dense_rank() OVER (ORDER BY run_id DESC) <= 10 AS is_recent
    FROM ops
    WHERE kind = 'step' AND run_id IS NOT NULL AND operation IS NOT NULL
      AND duration_seconds IS NOT NULL
), means AS (
    SELECT step_name, count(*) FILTER (is_recent) AS executions,
           round(sum(scaled) FILTER (is_recent) // executions * 0.00001, 4) AS avg_duration,
           round(sum(scaled) // count(*) * 0.00001, 4) AS overall_avg_duration
    FROM timed GROUP BY 1 HAVING executions > 0
)
SELECT *, (row_number() OVER (ORDER BY avg_duration DESC, step_name))::INT AS slowness_rank
FROM means
