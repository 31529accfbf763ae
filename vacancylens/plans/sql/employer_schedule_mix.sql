-- Each employer's share of every work schedule it offers, beside the schedule's share of all rows.
SELECT employer_id, schedule_name, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY employer_id))::BIGINT AS vacancies,
       count(*) / sum(count(*)) OVER (PARTITION BY employer_id) AS share,
       sum(count(*)) OVER (PARTITION BY schedule_name) / sum(count(*)) OVER () AS market_share
FROM vacancy GROUP BY employer_id, schedule_name
