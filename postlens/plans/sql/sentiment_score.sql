SELECT id, pos_hits, neg_hits, score FROM scored
