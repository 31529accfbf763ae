-- Equal-width salary_from histogram per schedule, 35 buckets over each own range.
WITH vals AS (
  SELECT schedule_name AS schedule_name, salary_from::DOUBLE AS x FROM vacancy
  WHERE salary_from IS NOT NULL AND schedule_name IS NOT NULL
), b AS (
  SELECT schedule_name, min(x) AS lo, max(x) AS hi, 35 AS nb FROM vals GROUP BY 1
), k AS (
  SELECT v.schedule_name, CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.x - b.lo) / ((b.hi - b.lo) / b.nb)), b.nb - 1) END AS bucket
  FROM vals v JOIN b USING (schedule_name)
), c AS (SELECT schedule_name, bucket, count(*) AS freq FROM k GROUP BY 1, 2
), spine AS (
  SELECT schedule_name, lo, hi, nb, unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE nb END)) AS bucket FROM b
)
SELECT s.schedule_name, s.bucket::INTEGER AS bucket, s.lo + s.bucket * ((s.hi - s.lo) / s.nb) AS bin,
       coalesce(c.freq, 0)::BIGINT AS freq, CASE WHEN c.freq > 0 THEN log10(c.freq) END AS log_freq
FROM spine s LEFT JOIN c ON c.schedule_name IS NOT DISTINCT FROM s.schedule_name AND c.bucket = s.bucket
