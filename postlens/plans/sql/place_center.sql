SELECT post_id AS id, place_lat AS lat, place_lon AS lon FROM scored WHERE len(ring) > 0
