SELECT CAST(time AS DATE) AS post_date, country, count(*) AS post_count FROM f_locations GROUP BY 1, 2
