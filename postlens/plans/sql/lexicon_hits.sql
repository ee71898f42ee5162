SELECT id, pos_hits, neg_hits FROM scored
