SELECT post_id, created_at, author_id, part_no, msg_offset, broker_ts FROM distinct_p
