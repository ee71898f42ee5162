SELECT geohash, sentiment, count(*) AS post_count FROM geo2_cells GROUP BY 1, 2
