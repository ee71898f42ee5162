SELECT geohash, count(*) AS post_count, avg(lat) AS lat, avg(lon) AS lon FROM geo2_cells GROUP BY geohash
