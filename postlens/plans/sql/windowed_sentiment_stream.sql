SELECT time_bucket(INTERVAL 10 MINUTE, time) AS window_start, time_bucket(INTERVAL 10 MINUTE, time) + INTERVAL 10 MINUTE AS window_end,
       sentiment, count(*) AS post_count
FROM f_sentiments GROUP BY 1, 2, 3
