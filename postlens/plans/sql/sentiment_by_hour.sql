SELECT date_trunc('hour', time) AS hour, sentiment, count(*) AS post_count FROM f_sentiments GROUP BY 1, 2
