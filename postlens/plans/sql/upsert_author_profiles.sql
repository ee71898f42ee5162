SELECT author_id,
       arg_max(screen_name, (created_at, broker_ts, part_no, msg_offset)) AS screen_name,
       arg_max(followers, (created_at, broker_ts, part_no, msg_offset)) AS followers,
       min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT post_id) AS posts
FROM valid WHERE author_id IS NOT NULL GROUP BY author_id
