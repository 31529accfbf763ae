-- Rows per (published_date, address_city); a null city is its own group.
SELECT published_date, address_city, count(*)::BIGINT AS n FROM vacancy GROUP BY 1, 2
