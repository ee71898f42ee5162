SELECT id, time, hashtags FROM f_hashtags
