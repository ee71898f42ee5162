SELECT part_no, msg_offset, broker_ts, post_id, created_at, text, hashtags, lon, lat, country, ring,
       author_id, screen_name, followers, retweets, favorites, is_retweet, retweeted_id, retweeted_author_id
FROM distinct_p
