SELECT 'locations' AS table_name, count(*) AS row_count FROM f_locations
UNION ALL SELECT 'sentiments', count(*) FROM f_sentiments
UNION ALL SELECT 'hashtags', count(*) FROM f_hashtags
UNION ALL SELECT 'keywords', count(*) FROM f_keywords
