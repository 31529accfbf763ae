-- Schedule shares per observed day, zeros filled, smoothed over four observed days and stacked.
WITH base AS (
  SELECT published_date, schedule_name FROM vacancy
  WHERE published_date IS NOT NULL AND schedule_name IS NOT NULL
), periods AS (SELECT DISTINCT published_date AS period FROM base
), cats AS (SELECT DISTINCT schedule_name FROM base
), counts AS (SELECT published_date AS period, schedule_name, count(*) AS n FROM base GROUP BY 1, 2
), filled AS (
  SELECT p.period, c.schedule_name, coalesce(n.n, 0)::BIGINT AS n
  FROM periods p CROSS JOIN cats c LEFT JOIN counts n ON n.period = p.period AND n.schedule_name = c.schedule_name
), shared AS (
  SELECT *, n / sum(n) OVER (PARTITION BY period) AS share FROM filled
), smooth AS (
  SELECT *, CASE WHEN count(share) OVER w = 4 THEN avg(share) OVER w END AS smoothed
  FROM shared WINDOW w AS (PARTITION BY schedule_name ORDER BY period ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
), stacked AS (
  SELECT *, CASE WHEN smoothed IS NOT NULL THEN coalesce(sum(smoothed) OVER (PARTITION BY period ORDER BY schedule_name
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS lower
  FROM smooth
)
SELECT period, schedule_name,
       CASE schedule_name WHEN 'Вахтовый метод' THEN 'Fly-in fly-out' WHEN 'Гибкий график' THEN 'Flexible schedule'
         WHEN 'Полный день' THEN 'Full day' WHEN 'Сменный график' THEN 'Shift schedule'
         WHEN 'Удаленная работа' THEN 'Remote work' ELSE schedule_name END AS label,
       n, share, smoothed, lower, lower + smoothed AS upper
FROM stacked
