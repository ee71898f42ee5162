SELECT 'locations' AS table_name, CAST(time AS DATE) AS post_date, count(*) AS row_count FROM f_locations GROUP BY 2
UNION ALL SELECT 'sentiments', CAST(time AS DATE), count(*) FROM f_sentiments GROUP BY 2
UNION ALL SELECT 'hashtags', CAST(time AS DATE), count(*) FROM f_hashtags GROUP BY 2
UNION ALL SELECT 'keywords', CAST(time AS DATE), count(*) FROM f_keywords GROUP BY 2
