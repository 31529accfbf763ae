-- Per city station: rows, and the station position of its lowest-id row.
SELECT address_metro_station_name AS station, count(*)::BIGINT AS amount,
       arg_min(address_metro_lat, (id, address_metro_lat, address_metro_lng)) AS lat,
       arg_min(address_metro_lng, (id, address_metro_lat, address_metro_lng)) AS lng
FROM vacancy
WHERE address_city = 'Санкт-Петербург' AND address_metro_station_name IS NOT NULL
  AND address_metro_lat IS NOT NULL AND address_metro_lng IS NOT NULL
GROUP BY 1
