-- Stored rows, distinct ids, ids stored more than once, and the extra rows.
SELECT count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM vacancy WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2))::BIGINT AS repeated_ids,
       (count(*) - count(DISTINCT id))::BIGINT AS extra_rows
FROM vacancy
