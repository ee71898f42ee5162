SELECT term, count(*) AS post_count FROM p_terms
WHERE field = 'keywords' AND term NOT IN (SELECT word FROM lex)
GROUP BY term ORDER BY post_count DESC, term LIMIT 50
