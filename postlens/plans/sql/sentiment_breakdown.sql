SELECT sentiment, count(*) AS post_count FROM f_sentiments GROUP BY sentiment
ORDER BY post_count DESC, sentiment LIMIT 3
