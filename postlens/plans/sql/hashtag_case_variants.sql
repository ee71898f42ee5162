WITH s AS (SELECT lower(sp) AS term, list_sort(list(DISTINCT sp)) AS variants
           FROM (SELECT unnest(hashtags) AS sp FROM f_hashtags) WHERE sp IS NOT NULL GROUP BY 1),
c AS (SELECT term, count(*) AS post_count FROM p_terms WHERE field = 'hashtags' GROUP BY term)
SELECT s.term, s.variants, len(s.variants)::INTEGER AS variant_count, c.post_count
FROM s JOIN c USING (term) WHERE len(s.variants) > 1
