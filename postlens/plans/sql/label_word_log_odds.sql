WITH ex AS (
  SELECT g.post_id, g.gold, k.keywords FROM gold g
  JOIN (SELECT post_id, any_value(keywords) AS keywords FROM scored GROUP BY post_id) k USING (post_id)
  WHERE g.gold IN ('positive', 'negative')),
tot AS (SELECT count(*) FILTER (WHERE gold = 'positive') AS bp, count(*) FILTER (WHERE gold = 'negative') AS bn FROM ex),
t AS (SELECT term, count(*) FILTER (WHERE gold = 'positive') AS pos_posts, count(*) FILTER (WHERE gold = 'negative') AS neg_posts
      FROM (SELECT gold, unnest(list_distinct(keywords)) AS term FROM ex) GROUP BY term),
pol AS (SELECT word AS term, CASE WHEN count(DISTINCT polarity) > 1 THEN 0 ELSE max(polarity) END::INTEGER AS polarity FROM lex GROUP BY word)
SELECT t.term, t.pos_posts, t.neg_posts,
       ln((t.pos_posts + 1.0) / (tot.bp - t.pos_posts + 1.0)) - ln((t.neg_posts + 1.0) / (tot.bn - t.neg_posts + 1.0)) AS log_odds,
       pol.polarity
FROM t CROSS JOIN tot LEFT JOIN pol USING (term)
