SELECT part_no, msg_offset, post_id, created_at, broker_ts,
       floor((epoch_us(broker_ts) - epoch_us(created_at)) / 1000000.0)::BIGINT AS lag_seconds
FROM valid WHERE epoch_us(broker_ts) - epoch_us(created_at) > 600 * 1000000
