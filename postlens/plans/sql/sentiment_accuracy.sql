SELECT g.gold, lower(s.sentiment3) AS predicted, count(*) AS posts
FROM gold g
JOIN (SELECT post_id, any_value(sentiment3) AS sentiment3 FROM scored GROUP BY post_id) s USING (post_id)
GROUP BY 1, 2
