SELECT id, retweets, favorites, engagement FROM scored
