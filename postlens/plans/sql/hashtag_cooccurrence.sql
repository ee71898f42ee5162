WITH t AS (SELECT row_number() OVER () AS r, unnest(list_distinct(list_transform(hashtags, lambda x: lower(x)))) AS term FROM f_hashtags)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS post_count
FROM t a JOIN t b ON a.r = b.r AND a.term < b.term GROUP BY 1, 2
