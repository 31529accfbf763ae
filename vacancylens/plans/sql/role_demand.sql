-- Vacancies, employers and the median rouble salary per professional role; the first line of an id counts.
WITH firsts AS (
  SELECT * FROM vacancy_items WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
), roles AS (
  SELECT DISTINCT id, r.name AS role FROM (SELECT id, unnest(professional_roles) AS r FROM firsts) WHERE r.name IS NOT NULL
)
SELECT role, count(*) AS vacancies, count(*) / (SELECT count(*) FROM firsts) AS share,
       count(DISTINCT employer.id) AS employers,
       count(salary."from") FILTER (WHERE salary.currency = 'RUR') AS salaried,
       median(salary."from") FILTER (WHERE salary.currency = 'RUR') AS median_salary
FROM firsts LEFT JOIN roles USING (id) GROUP BY role
