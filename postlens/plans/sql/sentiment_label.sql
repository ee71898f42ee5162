SELECT id, score, sentiment FROM scored
