SELECT term, count(*) AS post_count FROM p_terms WHERE field = 'hashtags' GROUP BY term
ORDER BY post_count DESC, term LIMIT 15
