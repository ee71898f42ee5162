SELECT id, time, country, lat, lon FROM f_locations
