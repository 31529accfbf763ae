-- Rows per non-null metro station name, all cities.
SELECT address_metro_station_name AS metro_station, count(*)::BIGINT AS amount
FROM vacancy WHERE address_metro_station_name IS NOT NULL GROUP BY 1
