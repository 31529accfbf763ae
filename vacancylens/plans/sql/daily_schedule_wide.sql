-- One row per day with one count column per known schedule, zeros filled.
SELECT published_date,
       count(*) FILTER (WHERE schedule_name = 'Вахтовый метод')::BIGINT AS fly_in_fly_out,
       count(*) FILTER (WHERE schedule_name = 'Гибкий график')::BIGINT AS flexible_schedule,
       count(*) FILTER (WHERE schedule_name = 'Полный день')::BIGINT AS full_day,
       count(*) FILTER (WHERE schedule_name = 'Сменный график')::BIGINT AS shift_schedule,
       count(*) FILTER (WHERE schedule_name = 'Удаленная работа')::BIGINT AS remote_work
FROM vacancy WHERE published_date IS NOT NULL AND schedule_name IS NOT NULL
GROUP BY 1
