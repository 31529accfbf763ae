-- Rows per observed (published_date, schedule_name) pair, both non-null.
SELECT published_date, schedule_name, count(*)::BIGINT AS n
FROM vacancy WHERE published_date IS NOT NULL AND schedule_name IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
