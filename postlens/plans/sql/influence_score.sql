SELECT id, author_id, coalesce(followers, 0) AS followers, engagement, influence FROM scored
