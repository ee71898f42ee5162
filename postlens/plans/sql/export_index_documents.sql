SELECT 'locations' AS index_name, CAST(epoch_ms(time) AS VARCHAR) AS time_ms, country,
       CAST(lat AS VARCHAR) || CASE WHEN CAST(lat AS VARCHAR) LIKE '%.%' THEN '' ELSE '.0' END || ',' ||
       CAST(lon AS VARCHAR) || CASE WHEN CAST(lon AS VARCHAR) LIKE '%.%' THEN '' ELSE '.0' END AS geolocation,
       NULL::VARCHAR AS sentiment, NULL::VARCHAR AS terms
FROM f_locations
UNION ALL
SELECT 'sentiments', CAST(epoch_ms(time) AS VARCHAR), NULL, NULL, sentiment, NULL FROM f_sentiments
UNION ALL
SELECT 'hashtags', CAST(epoch_ms(time) AS VARCHAR), NULL, NULL, NULL, list_aggregate(list_transform(hashtags, lambda t: t || ' '), 'string_agg', '') FROM f_hashtags
UNION ALL
SELECT 'keywords', CAST(epoch_ms(time) AS VARCHAR), NULL, NULL, NULL, list_aggregate(list_transform(keywords, lambda t: t || ' '), 'string_agg', '') FROM f_keywords
