-- Equal-width salary_from histogram per currency (null included), 75 buckets over each own range.
WITH vals AS (
  SELECT salary_currency, salary_from::DOUBLE AS x FROM vacancy
  WHERE salary_from IS NOT NULL
), b AS (
  SELECT salary_currency, min(x) AS lo, max(x) AS hi, 75 AS nb FROM vals GROUP BY 1
), k AS (
  SELECT v.salary_currency, CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / b.nb)), b.nb - 1) END AS bucket
  FROM vals v JOIN b ON v.salary_currency IS NOT DISTINCT FROM b.salary_currency
), c AS (SELECT salary_currency, bucket, count(*) AS freq FROM k GROUP BY 1, 2
), spine AS (
  SELECT salary_currency, lo, hi, nb, unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE nb END)) AS bucket FROM b
)
SELECT s.salary_currency, s.bucket::INTEGER AS bucket, s.lo + s.bucket * ((s.hi - s.lo) / s.nb) AS bin,
       coalesce(c.freq, 0)::BIGINT AS freq, CASE WHEN c.freq > 0 THEN log10(c.freq) END AS log_freq
FROM spine s LEFT JOIN c ON c.salary_currency IS NOT DISTINCT FROM s.salary_currency AND c.bucket = s.bucket
