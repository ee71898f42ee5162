SELECT date_trunc('hour', time) AS window_start, term, count(*) AS post_count
FROM p_terms WHERE field = 'hashtags' GROUP BY 1, 2
