-- Per id, the number of stored rows with no null column and no NaN double.
SELECT id, count(*)::BIGINT AS complete_rows FROM vacancy
WHERE id IS NOT NULL
  AND premium IS NOT NULL
  AND name IS NOT NULL
  AND department_id IS NOT NULL
  AND department_name IS NOT NULL
  AND has_test IS NOT NULL
  AND response_letter_required IS NOT NULL
  AND area_id IS NOT NULL
  AND area_name IS NOT NULL
  AND area_url IS NOT NULL
  AND salary_from IS NOT NULL
  AND salary_to IS NOT NULL
  AND salary_gross IS NOT NULL
  AND salary_currency IS NOT NULL
  AND type_id IS NOT NULL
  AND type_name IS NOT NULL
  AND address_city IS NOT NULL
  AND address_street IS NOT NULL
  AND address_building IS NOT NULL
  AND address_description IS NOT NULL
  AND address_lat IS NOT NULL AND NOT isnan(address_lat)
  AND address_lng IS NOT NULL AND NOT isnan(address_lng)
  AND address_raw IS NOT NULL
  AND address_id IS NOT NULL
  AND address_metro_station_id IS NOT NULL
  AND address_metro_station_name IS NOT NULL
  AND address_metro_line_id IS NOT NULL
  AND address_metro_line_name IS NOT NULL
  AND address_metro_lat IS NOT NULL AND NOT isnan(address_metro_lat)
  AND address_metro_lng IS NOT NULL AND NOT isnan(address_metro_lng)
  AND response_url IS NOT NULL
  AND sort_point_distance IS NOT NULL
  AND published_at IS NOT NULL
  AND created_at IS NOT NULL
  AND archived IS NOT NULL
  AND apply_alternate_url IS NOT NULL
  AND insider_interview_id IS NOT NULL
  AND insider_interview_url IS NOT NULL
  AND alternate_url IS NOT NULL
  AND employer_id IS NOT NULL
  AND employer_name IS NOT NULL
  AND employer_type IS NOT NULL
  AND employer_site_url IS NOT NULL
  AND employer_discription IS NOT NULL
  AND employer_url IS NOT NULL
  AND employer_branded_description IS NOT NULL
  AND employer_vacancies_url IS NOT NULL
  AND employer_open_vacancies IS NOT NULL
  AND employer_trusted IS NOT NULL
  AND employer_alternate_url IS NOT NULL
  AND employer_logo_urls_original IS NOT NULL
  AND employer_logo_urls_240 IS NOT NULL
  AND employer_logo_urls_90 IS NOT NULL
  AND employer_area_id IS NOT NULL
  AND employer_area_name IS NOT NULL
  AND employer_area_url IS NOT NULL
  AND employer_blacklisted IS NOT NULL
  AND snippet_requirement IS NOT NULL
  AND snippet_responsibility IS NOT NULL
  AND counters_responses IS NOT NULL
  AND contacts_name IS NOT NULL
  AND contacts_email IS NOT NULL
  AND schedule_id IS NOT NULL
  AND schedule_name IS NOT NULL
  AND accept_temporary IS NOT NULL
  AND url IS NOT NULL
  AND published_date IS NOT NULL
GROUP BY id
