WITH facts_loc AS (SELECT time, country, lat, lon FROM f_locations ),
facts_sen AS (SELECT time, sentiment FROM f_sentiments ),
facts_hash AS (SELECT time, hashtags AS terms FROM f_hashtags ),
facts_kw AS (SELECT time, keywords AS terms FROM f_keywords ),
cnt AS (SELECT 'locations' AS index_name, count(*) AS post_count FROM facts_loc
        UNION ALL SELECT 'sentiments', count(*) FROM facts_sen
        UNION ALL SELECT 'hashtags', count(*) FROM facts_hash
        UNION ALL SELECT 'keywords', count(*) FROM facts_kw),
terms_all AS (
  SELECT 'sentiments' AS idx, 'sentiment' AS fld, sentiment AS bucket, count(*) AS c FROM facts_sen GROUP BY 3
  UNION ALL SELECT 'locations', 'country', country, count(*) FROM facts_loc GROUP BY 3
  UNION ALL SELECT 'hashtags', 'hashtags', term, count(*) FROM (SELECT unnest(list_distinct(list_transform(terms, lambda t: lower(t)))) AS term FROM facts_hash) GROUP BY 3
  UNION ALL SELECT 'keywords', 'keywords', term, count(*) FROM (SELECT unnest(list_distinct(list_transform(terms, lambda t: lower(t)))) AS term FROM facts_kw) GROUP BY 3),
cells AS (
  SELECT lat, lon,
    substr('0123456789bcdefghjkmnpqrstuvwxyz',
      1 + ((((gx >> 4) & 1) << 4) | (((gy >> 4) & 1) << 3) | (((gx >> 3) & 1) << 2) | (((gy >> 3) & 1) << 1) | ((gx >> 2) & 1))::INTEGER, 1)
    || substr('0123456789bcdefghjkmnpqrstuvwxyz',
      1 + ((((gy >> 2) & 1) << 4) | (((gx >> 1) & 1) << 3) | (((gy >> 1) & 1) << 2) | ((gx & 1) << 1) | (gy & 1))::INTEGER, 1) AS geohash
  FROM (SELECT lat, lon, least(floor((lon + 180.0) / 360.0 * 32.0), 31)::BIGINT AS gx,
               least(floor((lat + 90.0) / 180.0 * 32.0), 31)::BIGINT AS gy FROM facts_loc)),
grid AS (SELECT geohash, count(*) AS c, avg(lat) AS lat, avg(lon) AS lon FROM cells GROUP BY geohash)
SELECT pc.panel_id, NULL::VARCHAR AS bucket, cnt.post_count, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
FROM panel_catalog pc JOIN cnt USING (index_name) WHERE pc.agg_type = 'count'
UNION ALL
SELECT panel_id, bucket, c, NULL, NULL FROM (
  SELECT pc.panel_id, t.bucket, t.c, pc.bucket_size,
         row_number() OVER (PARTITION BY pc.panel_id ORDER BY t.c DESC, t.bucket) AS rn
  FROM panel_catalog pc JOIN terms_all t ON t.idx = pc.index_name AND t.fld = pc.agg_field
  WHERE pc.agg_type = 'terms') WHERE rn <= bucket_size
UNION ALL
SELECT pc.panel_id, g.geohash, g.c, g.lat, g.lon FROM panel_catalog pc JOIN grid g ON pc.agg_type = 'geohash_grid'
