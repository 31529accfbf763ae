-- Each stored row strictly inside the map box with its grid cell indices.
WITH lat_e AS (
  SELECT i, CASE WHEN i = 14 THEN 60.1357::DOUBLE
                 ELSE i * ((60.1357::DOUBLE - 59.7498::DOUBLE) / 14) + 59.7498::DOUBLE END AS e
  FROM range(15) t(i)
), lng_e AS (
  SELECT i, CASE WHEN i = 29 THEN 30.7645::DOUBLE
                 ELSE i * ((30.7645::DOUBLE - 30.0002::DOUBLE) / 29) + 30.0002::DOUBLE END AS e
  FROM range(30) t(i)
)
SELECT id,
       ((SELECT count(*) FROM lat_e WHERE e <= v.address_lat) - 1)::INTEGER AS lat_idx,
       ((SELECT count(*) FROM lng_e WHERE e <= v.address_lng) - 1)::INTEGER AS lng_idx,
       salary_from
FROM vacancy v
WHERE address_lat > 59.7498::DOUBLE AND address_lat < 60.1357::DOUBLE
  AND address_lng > 30.0002::DOUBLE AND address_lng < 30.7645::DOUBLE
