SELECT id, time, author_id, is_retweet, country, lat, lon, hashtags, keywords, engagement, influence, score, sentiment
FROM scored
