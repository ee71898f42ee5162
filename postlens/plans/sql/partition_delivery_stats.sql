SELECT part_no, count(*) AS messages, count(DISTINCT msg_offset) AS distinct_offsets,
       count(*) - count(DISTINCT msg_offset) AS repeated_rows,
       count(*) FILTER (WHERE msg_key IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE created_at IS NULL OR text IS NULL) AS rejected_rows,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM posts GROUP BY part_no
