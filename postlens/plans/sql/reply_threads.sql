WITH RECURSIVE replies_j AS (
  SELECT part_no, msg_offset, broker_ts,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM reply_feed
),
both_feeds AS (
  SELECT 0 AS feed, part_no, msg_offset, broker_ts, post_id, created_at, author_id,
         TRY_CAST(j->>'in_reply_to_status_id' AS BIGINT) AS reply_to
  FROM valid
  UNION ALL
  SELECT 1, part_no, msg_offset, broker_ts, TRY_CAST(j->>'id' AS BIGINT),
         CASE WHEN strftime(try_strptime(substr(j->>'created_at', 5, 15) || ' ' || right(j->>'created_at', 4), '%b %d %H:%M:%S %Y'), '%a') = substr(j->>'created_at', 1, 3)
              THEN try_strptime(j->>'created_at', '%a %b %d %H:%M:%S %z %Y') END,
         TRY_CAST(j->'user'->>'id' AS BIGINT), TRY_CAST(j->>'in_reply_to_status_id' AS BIGINT)
  FROM replies_j WHERE coalesce(j->'extended_tweet'->>'full_text', j->>'full_text', j->>'text') IS NOT NULL
),
once AS (
  SELECT * FROM both_feeds WHERE post_id IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY broker_ts, feed, part_no, msg_offset) = 1
),
below AS (
  SELECT post_id AS root_id, post_id, author_id, created_at, 0 AS depth FROM once
  WHERE reply_to IS NULL OR reply_to NOT IN (SELECT post_id FROM once)
  UNION ALL
  SELECT b.root_id, o.post_id, o.author_id, o.created_at, b.depth + 1 FROM below b JOIN once o ON o.reply_to = b.post_id
)
SELECT root_id, count(*) - 1 AS replies, max(depth)::BIGINT AS depth, count(DISTINCT author_id) AS authors,
       max(created_at) AS last_time
FROM below GROUP BY root_id HAVING count(*) > 1
