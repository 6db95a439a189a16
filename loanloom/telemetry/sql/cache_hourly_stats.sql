SELECT hour_start, count(*) FILTER (outcome = 'hit') AS hits,
       count(*) FILTER (outcome = 'miss') AS misses, count(*) FILTER (outcome = 'error') AS errors,
       hits + misses AS requests,
       coalesce(round(hits * 100000 // nullif(requests, 0) * 0.001, 2), 0) AS hit_ratio,
       coalesce(round(errors * 10000000 // nullif(requests, 0) * 0.00001, 4), 0) AS error_rate
FROM range(TIMESTAMP '2026-02-14', TIMESTAMP '2026-02-15', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN ops ON kind = 'cache' AND date_trunc('hour', ts) = hour_start
GROUP BY 1
