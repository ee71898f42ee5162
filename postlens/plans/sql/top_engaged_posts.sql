SELECT post_id, author_id, created_at AS time, coalesce(retweets, 0) + coalesce(favorites, 0) AS engagement
FROM distinct_p ORDER BY engagement DESC, post_id LIMIT 20
