SELECT term, count(*) AS post_count, avg(score) AS avg_score, count(*) FILTER (WHERE sentiment = 'Positive') AS positive_count
FROM (SELECT unnest(list_distinct(keywords)) AS term, score, sentiment FROM scored WHERE len(keywords) > 0)
GROUP BY term
