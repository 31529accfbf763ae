-- Each observed schedule's share of its day's rows.
SELECT published_date, schedule_name, n, n / sum(n) OVER (PARTITION BY published_date) AS share
FROM (SELECT published_date, schedule_name, count(*)::BIGINT AS n
      FROM vacancy WHERE published_date IS NOT NULL AND schedule_name IS NOT NULL GROUP BY 1, 2) c
