WITH d AS (SELECT CAST(time AS DATE) AS post_date, term, count(*) AS post_count FROM p_terms WHERE field = 'hashtags' GROUP BY 1, 2),
g AS (SELECT d.post_date, d.term, d.post_count, coalesce(p.post_count, 0) AS prev_count,
             d.post_count - coalesce(p.post_count, 0) AS growth
      FROM d LEFT JOIN d p ON p.term = d.term AND p.post_date = d.post_date - INTERVAL 1 DAY)
SELECT post_date, term, post_count, prev_count, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY post_date ORDER BY growth DESC, term) AS rn FROM g WHERE growth > 0)
WHERE rn <= 10
