SELECT id, lat, lon, source FROM scored
