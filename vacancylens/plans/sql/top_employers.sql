-- The 70 employers with most rows (ties to the lower id) and their most frequent name.
WITH counts AS (
  SELECT employer_id, count(*) AS vacancies FROM vacancy WHERE employer_id IS NOT NULL GROUP BY 1
  ORDER BY vacancies DESC, employer_id LIMIT 70
), names AS (
  SELECT employer_id, employer_name, count(*) AS n FROM vacancy
  WHERE employer_id IN (SELECT employer_id FROM counts) AND employer_name IS NOT NULL GROUP BY 1, 2
)
SELECT c.employer_id, (SELECT arg_min(employer_name, (-n, employer_name)) FROM names m WHERE m.employer_id = c.employer_id) AS employer_name,
       c.vacancies::BIGINT AS vacancies
FROM counts c
