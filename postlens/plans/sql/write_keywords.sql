SELECT id, time, keywords FROM f_keywords
