SELECT part_no, msg_offset, broker_ts,
       CASE WHEN payload IS NULL THEN 'null_payload'
            WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j, '$.created_at') IS NULL AND json_type(j, '$.text') IS NULL THEN 'notice'
            WHEN created_at IS NULL THEN 'bad_time'
            ELSE 'no_text' END AS reason,
       payload
FROM posts WHERE created_at IS NULL OR text IS NULL
