SELECT id, score, sentiment3 AS sentiment FROM scored
