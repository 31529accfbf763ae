-- The 70 city stations with most rows, ties by name.
SELECT address_metro_station_name AS metro_station, count(*)::BIGINT AS amount
FROM vacancy WHERE address_city = 'Санкт-Петербург' AND address_metro_station_name IS NOT NULL
GROUP BY 1 ORDER BY amount DESC, metro_station LIMIT 70
