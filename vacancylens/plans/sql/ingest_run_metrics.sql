-- Counts of each ingest run; an id is new to the run that staged it first, unless the store held it before.
WITH records AS (
  SELECT run_id, reply_no, position, max(staged) AS staged FROM (
    SELECT run_id, reply_no, position, 1 AS staged FROM ingest_staging
    UNION ALL SELECT run_id, reply_no, position, 0 FROM ingest_quarantine
  ) GROUP BY ALL
), runs AS (
  SELECT run_id, count(position) AS received, sum(staged)::BIGINT AS parsed FROM records GROUP BY run_id
), firsts AS (
  SELECT id, min(run_id) AS run_id FROM ingest_staging WHERE id NOT IN (SELECT id FROM vacancy WHERE id IS NOT NULL) GROUP BY id
), counted AS (
  SELECT *, (SELECT count(DISTINCT id) FROM ingest_staging s WHERE s.run_id = r.run_id) AS ids,
         (SELECT count(*) FROM firsts f WHERE f.run_id = r.run_id) AS written
  FROM runs r
)
SELECT run_id, received, parsed, ids - written AS duplicate_ids, written,
       ((SELECT count(DISTINCT id) FROM vacancy) + sum(written) OVER (ORDER BY run_id))::BIGINT AS stored_after
FROM counted
