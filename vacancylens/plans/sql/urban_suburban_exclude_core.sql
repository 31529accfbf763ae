-- Salary histograms of the city core (75 buckets) and the towns around it (35 buckets), the whole core box left out of the towns.
WITH tagged AS (
  SELECT CASE
    WHEN area_id = 2 AND address_city = 'Санкт-Петербург'
         AND address_lat > 59.5 AND address_lat < 60.3 AND address_lng > 30.2 AND address_lng < 30.5 THEN 'urban'
    WHEN area_id = 2 AND address_city IS NOT NULL AND address_city <> 'Санкт-Петербург'
         AND address_lat > 58 AND address_lat < 61 AND address_lng > 29 AND address_lng < 31
         AND (address_lng < 30.2 OR address_lng > 30.5 OR address_lat < 59.5 OR address_lat > 60.3) THEN 'suburban' END AS segment,
    salary_from::DOUBLE AS x
  FROM vacancy
), vals AS (SELECT * FROM tagged WHERE segment IS NOT NULL AND x IS NOT NULL
), b AS (
  SELECT segment, min(x) AS lo, max(x) AS hi, CASE segment WHEN 'urban' THEN 75 ELSE 35 END AS nb FROM vals GROUP BY 1
), k AS (
  SELECT v.segment, CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / b.nb)), b.nb - 1) END AS bucket
  FROM vals v JOIN b USING (segment)
), c AS (SELECT segment, bucket, count(*) AS freq FROM k GROUP BY 1, 2
), spine AS (
  SELECT segment, lo, hi, nb, unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE nb END)) AS bucket FROM b
)
SELECT s.segment, s.bucket::INTEGER AS bucket, s.lo + s.bucket * ((s.hi - s.lo) / s.nb) AS bin,
       coalesce(c.freq, 0)::BIGINT AS freq, CASE WHEN c.freq > 0 THEN log10(c.freq) END AS log_freq
FROM spine s LEFT JOIN c ON c.segment = s.segment AND c.bucket = s.bucket
