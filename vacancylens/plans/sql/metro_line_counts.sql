-- Per city metro line: rows, distinct stations, and its most frequent line name.
WITH rows AS (
  SELECT * FROM vacancy WHERE address_city = 'Санкт-Петербург' AND address_metro_line_id IS NOT NULL
), names AS (
  SELECT address_metro_line_id, address_metro_line_name, count(*) AS n FROM rows
  WHERE address_metro_line_name IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT address_metro_line_id, arg_min(address_metro_line_name, (-n, address_metro_line_name)) AS line_name
  FROM names GROUP BY 1
)
SELECT r.address_metro_line_id AS line_id, b.line_name, count(*)::BIGINT AS vacancies,
       count(DISTINCT r.address_metro_station_name)::BIGINT AS stations
FROM rows r LEFT JOIN best b USING (address_metro_line_id)
GROUP BY 1, 2
