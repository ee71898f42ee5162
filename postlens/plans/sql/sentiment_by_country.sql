SELECT country, sentiment, count(*) AS post_count, avg(score) AS avg_score
FROM scored WHERE country IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
