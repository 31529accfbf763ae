-- Rows, share and salary_from range per salary currency; a null currency is its own group.
SELECT salary_currency, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM vacancy) AS share,
       count(salary_from)::BIGINT AS with_from, min(salary_from) AS min_from, max(salary_from) AS max_from
FROM vacancy GROUP BY 1
