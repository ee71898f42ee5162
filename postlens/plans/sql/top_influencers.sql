SELECT author_id,
       max(sqrt((1.0 + coalesce(followers, 0)::DOUBLE) * (1.0 + (coalesce(retweets, 0) + coalesce(favorites, 0))::DOUBLE))) AS max_influence,
       count(*) AS posts
FROM distinct_p WHERE author_id IS NOT NULL GROUP BY author_id ORDER BY max_influence DESC, author_id LIMIT 20
