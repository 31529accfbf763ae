-- The 70 most frequent titles (ties to the smallest) with their share of titled rows.
SELECT name, count(*)::BIGINT AS rows, count(*) / (SELECT count(name) FROM vacancy) AS share
FROM vacancy WHERE name IS NOT NULL GROUP BY 1 ORDER BY rows DESC, name LIMIT 70
