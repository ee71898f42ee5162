SELECT count(*) AS post_count FROM f_sentiments
