SELECT CAST(created_at AS DATE) AS post_date, count(*) AS posts, count(*) FILTER (WHERE is_retweet) AS retweets,
       (count(*) FILTER (WHERE is_retweet))::DOUBLE / count(*) AS share
FROM distinct_p GROUP BY 1
