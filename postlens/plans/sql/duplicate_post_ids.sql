SELECT post_id, count(*) AS deliveries, count(DISTINCT (part_no, msg_offset)) AS distinct_messages,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM valid GROUP BY post_id HAVING count(*) > 1
