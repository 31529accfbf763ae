-- Vacancies, salaried rows and mean salary_from per cell of the 14 x 29 map grid, all cells listed.
WITH lat_e AS (
  SELECT i, CASE WHEN i = 14 THEN 60.1357::DOUBLE
                 ELSE i * ((60.1357::DOUBLE - 59.7498::DOUBLE) / 14) + 59.7498::DOUBLE END AS e
  FROM range(15) t(i)
), lng_e AS (
  SELECT i, CASE WHEN i = 29 THEN 30.7645::DOUBLE
                 ELSE i * ((30.7645::DOUBLE - 30.0002::DOUBLE) / 29) + 30.0002::DOUBLE END AS e
  FROM range(30) t(i)
), kept AS (
  SELECT salary_from, address_lat, address_lng FROM vacancy
  WHERE address_lat > 59.7498::DOUBLE AND address_lat < 60.1357::DOUBLE
    AND address_lng > 30.0002::DOUBLE AND address_lng < 30.7645::DOUBLE
), idx AS (
  SELECT k.salary_from,
         (SELECT count(*) FROM lat_e WHERE e <= k.address_lat) - 1 AS lat_idx,
         (SELECT count(*) FROM lng_e WHERE e <= k.address_lng) - 1 AS lng_idx
  FROM kept k
), agg AS (
  SELECT lat_idx, lng_idx, count(*) AS vacancies, count(salary_from) AS salaried, avg(salary_from) AS mean_salary
  FROM idx GROUP BY lat_idx, lng_idx
), cells AS (
  SELECT a.i AS lat_idx, b.i AS lng_idx, a.e AS lat_min, a2.e AS lat_max, b.e AS lng_min, b2.e AS lng_max
  FROM lat_e a JOIN lat_e a2 ON a2.i = a.i + 1, lng_e b JOIN lng_e b2 ON b2.i = b.i + 1
)
SELECT c.lat_idx::INTEGER AS lat_idx, c.lng_idx::INTEGER AS lng_idx, lat_min, lat_max, lng_min, lng_max,
       coalesce(vacancies, 0)::BIGINT AS vacancies, coalesce(salaried, 0)::BIGINT AS salaried,
       coalesce(mean_salary, 0)::DOUBLE AS mean_salary
FROM cells c LEFT JOIN agg USING (lat_idx, lng_idx)
