WITH p AS (SELECT author_id, created_at, post_id FROM distinct_p WHERE author_id IS NOT NULL),
l AS (SELECT *, lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at, post_id) AS prev FROM p),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY author_id ORDER BY created_at, post_id ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM s GROUP BY author_id, sid
