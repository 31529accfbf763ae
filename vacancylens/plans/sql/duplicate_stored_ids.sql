-- Ids stored more than once: copies, and distinct versions over all columns.
SELECT id, count(*)::BIGINT AS copies, count(DISTINCT v)::BIGINT AS variants
FROM (SELECT id, to_json(vacancy) AS v FROM vacancy) t
GROUP BY id HAVING count(*) >= 2
