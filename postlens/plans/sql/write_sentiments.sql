SELECT id, time, sentiment FROM f_sentiments
