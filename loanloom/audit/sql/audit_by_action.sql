SELECT action, coalesce(table_name, 'none') AS table_name, count(*) AS entries,
       count(*) FILTER (created_at >= '2026-01-16') AS recent_entries,
       count(DISTINCT user_id) AS actors, max(created_at) AS last_at
FROM audit GROUP BY 1, 2
