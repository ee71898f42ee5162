SELECT CAST(time AS DATE) AS post_date, term, count(*) AS post_count FROM p_terms WHERE field = 'hashtags' GROUP BY 1, 2
