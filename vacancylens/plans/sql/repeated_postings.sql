-- Jobs (employer, title without regard to case and spacing, city) posted under several ids.
SELECT employer_id, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS title, address_city,
       count(DISTINCT id) AS postings, min(published_date) AS first_date, max(published_date) AS last_date
FROM vacancy GROUP BY 1, 2, 3 HAVING count(DISTINCT id) >= 2
