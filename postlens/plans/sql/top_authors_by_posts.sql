SELECT author_id, arg_max(screen_name, (created_at, post_id)) AS screen_name, count(DISTINCT post_id) AS posts,
       count(DISTINCT post_id) FILTER (WHERE is_retweet) AS retweets
FROM distinct_p WHERE author_id IS NOT NULL GROUP BY author_id ORDER BY posts DESC, author_id LIMIT 20
