-- Per schedule (null its own group): rows, rows with salary_from, their share, and mean salary_from and salary_to.
SELECT schedule_name, count(*)::BIGINT AS vacancies, count(salary_from)::BIGINT AS with_from,
       count(salary_from) / count(*) AS salaried_share, avg(salary_from) AS mean_from, avg(salary_to) AS mean_to
FROM vacancy GROUP BY 1
