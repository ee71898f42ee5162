WITH notices AS (
  SELECT DISTINCT TRY_CAST(payload::JSON->'delete'->'status'->>'id' AS BIGINT) AS post_id
  FROM (SELECT payload FROM tweet_feed UNION ALL SELECT payload FROM reply_feed) WHERE json_valid(payload)
)
SELECT post_id, (SELECT count(*) FROM f_locations f WHERE f.id = n.post_id) AS locations,
       (SELECT count(*) FROM f_sentiments f WHERE f.id = n.post_id) AS sentiments,
       (SELECT count(*) FROM f_hashtags f WHERE f.id = n.post_id) AS hashtags,
       (SELECT count(*) FROM f_keywords f WHERE f.id = n.post_id) AS keywords
FROM notices n WHERE post_id IS NOT NULL
