-- Shared steps for the DuckDB statements of the jobs: parse the feed, keep valid
-- posts, enrich them and build the four fact tables.  Each job's statement is a
-- SELECT over these names.
WITH
feed_j AS (
  SELECT part_no, msg_offset, broker_ts, msg_key, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM tweet_feed
),
posts_raw AS (
  SELECT part_no, msg_offset, broker_ts, msg_key, payload, j,
         j->>'created_at' AS created_raw,
         coalesce(CASE WHEN json_type(j, '$.extended_tweet') = 'OBJECT' THEN j->'extended_tweet'->>'full_text' END,
                  j->>'full_text', j->>'text') AS text_raw
  FROM feed_j
),
posts AS (
  SELECT part_no, msg_offset, broker_ts,
         TRY_CAST(j->>'id' AS BIGINT) AS post_id,
         CASE WHEN regexp_full_match(created_raw, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
                   AND strftime(try_strptime(substr(created_raw, 5, 15) || ' ' || right(created_raw, 4), '%b %d %H:%M:%S %Y'), '%a') = substr(created_raw, 1, 3)
              THEN try_strptime(created_raw, '%a %b %d %H:%M:%S %z %Y') END AS created_at,
         replace(replace(replace(replace(text_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS text,
         CASE WHEN j IS NULL THEN NULL
              WHEN json_type(j, '$.extended_tweet') = 'OBJECT'
                THEN coalesce(json_extract_string(j, '$.extended_tweet.entities.hashtags[*].text'), [])
              ELSE coalesce(json_extract_string(j, '$.entities.hashtags[*].text'), []) END AS hashtags,
         TRY_CAST(j->'coordinates'->'coordinates'->>0 AS DOUBLE) AS lon,
         TRY_CAST(j->'coordinates'->'coordinates'->>1 AS DOUBLE) AS lat,
         j->'place'->>'country' AS country,
         TRY_CAST(j->'place'->'bounding_box'->'coordinates'->0 AS DOUBLE[][]) AS ring,
         TRY_CAST(j->'user'->>'id' AS BIGINT) AS author_id,
         j->'user'->>'screen_name' AS screen_name,
         TRY_CAST(j->'user'->>'followers_count' AS BIGINT) AS followers,
         TRY_CAST(j->>'retweet_count' AS BIGINT) AS retweets,
         TRY_CAST(j->>'favorite_count' AS BIGINT) AS favorites,
         CASE WHEN j IS NULL THEN NULL ELSE coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) END AS is_retweet,
         TRY_CAST(j->'retweeted_status'->>'id' AS BIGINT) AS retweeted_id,
         TRY_CAST(j->'retweeted_status'->'user'->>'id' AS BIGINT) AS retweeted_author_id,
         msg_key, payload, j
  FROM posts_raw
),
valid AS (
  SELECT * FROM posts WHERE created_at IS NOT NULL AND text IS NOT NULL
),
distinct_p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY broker_ts, part_no, msg_offset) AS rn_
    FROM valid) WHERE rn_ = 1
),
lex_entries AS (
  SELECT list_name, line_no, line AS word FROM opinion_lexicon
  WHERE revision = (SELECT max(revision) FROM opinion_lexicon)
    AND NOT starts_with(line, ';') AND NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')
),
lex AS (
  SELECT DISTINCT word, CASE list_name WHEN 'positive' THEN 1 ELSE -1 END::INTEGER AS polarity
  FROM lex_entries WHERE list_name IN ('positive', 'negative')
),
wordlists AS (
  SELECT coalesce((SELECT list(word) FROM lex WHERE polarity = 1), []) AS pos_words,
         coalesce((SELECT list(word) FROM lex WHERE polarity = -1), []) AS neg_words,
         coalesce((SELECT list(word) FROM stop_words), []) AS stop_list
),
tokens AS (
  SELECT v.*,
         list_filter(regexp_extract_all(
             regexp_replace(regexp_replace(regexp_replace(lower(v.text),
               'http[^ \t\n\x0B\f\r]*', '', 'g'), '@[^ \t\n\x0B\f\r]*', '', 'g'), '[[:punct:]]', '', 'g'),
             '[a-z]+'), lambda w: NOT list_contains(wl.stop_list, w)) AS keywords,
         string_split(regexp_replace(regexp_replace(lower(v.text), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                      '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'), ' ') AS s_tokens,
         wl.pos_words, wl.neg_words
  FROM valid v CROSS JOIN wordlists wl
),
centers AS (
  SELECT t.*,
         CASE WHEN len(ring) > 0 THEN list_reduce(list_transform(ring, lambda v: v[2]), lambda a, b: a + b, 0.0) / len(ring) END AS place_lat,
         CASE WHEN len(ring) > 0 THEN list_reduce(list_transform(ring, lambda v: v[1]), lambda a, b: a + b, 0.0) / len(ring) END AS place_lon
  FROM tokens t
),
enriched AS (
  SELECT post_id AS id, created_at AS time, author_id, is_retweet, country,
         CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat
              WHEN place_lat IS NOT NULL AND place_lon IS NOT NULL THEN place_lat END AS lat,
         CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon
              WHEN place_lat IS NOT NULL AND place_lon IS NOT NULL THEN place_lon END AS lon,
         CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'point'
              WHEN place_lat IS NOT NULL AND place_lon IS NOT NULL THEN 'place' END AS source,
         hashtags, keywords,
         coalesce(retweets, 0) + coalesce(favorites, 0) AS engagement,
         sqrt((1.0 + coalesce(followers, 0)::DOUBLE) * (1.0 + (coalesce(retweets, 0) + coalesce(favorites, 0))::DOUBLE)) AS influence,
         len(list_filter(s_tokens, lambda w: w <> '' AND list_contains(pos_words, w)))::INTEGER AS pos_hits,
         len(list_filter(s_tokens, lambda w: w <> '' AND list_contains(neg_words, w)))::INTEGER AS neg_hits,
         retweets, favorites, followers, place_lat, place_lon, ring, post_id, created_at
  FROM centers
),
scored AS (
  SELECT *, tanh((pos_hits - neg_hits)::DOUBLE) AS score,
         CASE WHEN tanh((pos_hits - neg_hits)::DOUBLE) > 0.3 THEN 'Positive'
              WHEN tanh((pos_hits - neg_hits)::DOUBLE) < 0.3 THEN 'Negative' ELSE 'Neutral' END AS sentiment,
         CASE WHEN pos_hits > neg_hits THEN 'Positive' WHEN pos_hits < neg_hits THEN 'Negative' ELSE 'Neutral' END AS sentiment3
  FROM enriched
),
f_locations AS (
  SELECT id, time, country, lat, lon FROM scored WHERE country IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
f_sentiments AS (SELECT id, time, sentiment FROM scored),
f_hashtags AS (SELECT id, time, hashtags FROM scored WHERE len(hashtags) > 0),
f_keywords AS (SELECT id, time, keywords FROM scored WHERE len(keywords) > 0),
p_terms AS (
  SELECT 'hashtags' AS field, id, time, unnest(list_distinct(list_transform(hashtags, lambda t: lower(t)))) AS term FROM f_hashtags
  UNION ALL
  SELECT 'keywords' AS field, id, time, unnest(list_distinct(list_transform(keywords, lambda t: lower(t)))) AS term FROM f_keywords
),
geo2 AS (
  SELECT *, least(floor((lon + 180.0) / 360.0 * 32.0), 31)::BIGINT AS gx,
            least(floor((lat + 90.0) / 180.0 * 32.0), 31)::BIGINT AS gy
  FROM (SELECT id, time, country, lat, lon, sentiment FROM scored
        WHERE country IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
),
geo2_cells AS (
  SELECT *,
    substr('0123456789bcdefghjkmnpqrstuvwxyz',
      1 + ((((gx >> 4) & 1) << 4) | (((gy >> 4) & 1) << 3) | (((gx >> 3) & 1) << 2) | (((gy >> 3) & 1) << 1) | ((gx >> 2) & 1))::INTEGER, 1)
    || substr('0123456789bcdefghjkmnpqrstuvwxyz',
      1 + ((((gy >> 2) & 1) << 4) | (((gx >> 1) & 1) << 3) | (((gy >> 1) & 1) << 2) | ((gx & 1) << 1) | (gy & 1))::INTEGER, 1) AS geohash
  FROM geo2
),
label_rows AS (
  SELECT DISTINCT label_id, post_id, annotator, labeled_at,
         lower(regexp_replace(label, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS label
  FROM sentiment_labels
),
votes AS (
  SELECT post_id, annotator, arg_max(label, (labeled_at, label_id)) AS label
  FROM label_rows WHERE label IN ('positive', 'negative', 'neutral') GROUP BY post_id, annotator
),
gold AS (
  SELECT post_id, gold, votes, agree FROM (
    SELECT post_id,
           count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n,
           count(*) FILTER (WHERE label = 'neutral') AS u, count(*) AS votes,
           greatest(count(*) FILTER (WHERE label = 'positive'), count(*) FILTER (WHERE label = 'negative'),
                    count(*) FILTER (WHERE label = 'neutral')) AS agree,
           CASE WHEN count(*) FILTER (WHERE label = 'positive') > greatest(count(*) FILTER (WHERE label = 'negative'), count(*) FILTER (WHERE label = 'neutral')) THEN 'positive'
                WHEN count(*) FILTER (WHERE label = 'negative') > greatest(count(*) FILTER (WHERE label = 'positive'), count(*) FILTER (WHERE label = 'neutral')) THEN 'negative'
                WHEN count(*) FILTER (WHERE label = 'neutral') > greatest(count(*) FILTER (WHERE label = 'positive'), count(*) FILTER (WHERE label = 'negative')) THEN 'neutral' END AS gold
    FROM votes GROUP BY post_id) WHERE gold IS NOT NULL
),
legacy_docs AS (
  SELECT index_name, doc_id, any_value(source_doc)::JSON AS d FROM index_export GROUP BY index_name, doc_id
),
legacy AS (
  SELECT index_name, doc_id,
         CASE WHEN regexp_full_match(d->>'time', '[0-9]+') THEN epoch_ms(TRY_CAST(d->>'time' AS BIGINT))::TIMESTAMPTZ
              WHEN regexp_matches(d->>'time', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN TRY_CAST(d->>'time' AS TIMESTAMPTZ) END AS time,
         CASE WHEN index_name = 'locations' THEN d->>'country' END AS country,
         CASE WHEN index_name = 'locations' THEN TRY_CAST(trim(split_part(d->>'geolocation', ',', 1)) AS DOUBLE) END AS lat,
         CASE WHEN index_name = 'locations' THEN TRY_CAST(trim(split_part(d->>'geolocation', ',', 2)) AS DOUBLE) END AS lon,
         CASE WHEN index_name = 'sentiments' THEN d->>'sentiment' END AS sentiment,
         CASE WHEN index_name = 'hashtags' AND d->>'hashtags' IS NOT NULL THEN list_filter(string_split(d->>'hashtags', ' '), lambda t: t <> '')
              WHEN index_name = 'keywords' AND d->>'keywords' IS NOT NULL THEN list_filter(string_split(d->>'keywords', ' '), lambda t: t <> '') END AS terms
  FROM legacy_docs
)
