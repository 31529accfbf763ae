-- Per city station: rows, rows with a salary and their mean salary_from.
SELECT address_metro_station_name AS station, count(*)::BIGINT AS vacancies,
       count(salary_from)::BIGINT AS salaried, avg(salary_from) AS mean_salary
FROM vacancy WHERE address_city = 'Санкт-Петербург' AND address_metro_station_name IS NOT NULL
GROUP BY 1
