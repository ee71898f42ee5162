SELECT retweeted_id AS original_id, arg_min(retweeted_author_id, post_id) AS original_author_id,
       count(DISTINCT post_id) AS retweets
FROM distinct_p WHERE is_retweet AND retweeted_id IS NOT NULL GROUP BY retweeted_id
ORDER BY retweets DESC, original_id LIMIT 20
