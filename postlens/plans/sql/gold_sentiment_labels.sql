SELECT post_id, gold, votes, agree FROM gold
