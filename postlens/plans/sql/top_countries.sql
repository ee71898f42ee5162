SELECT country, count(*) AS post_count FROM f_locations GROUP BY country
ORDER BY post_count DESC, country LIMIT 10
