SELECT CAST(created_at AS DATE) AS post_date, count(*) AS deliveries, count(DISTINCT post_id) AS distinct_posts,
       count(DISTINCT post_id) FILTER (WHERE is_retweet) AS retweets
FROM valid GROUP BY 1
