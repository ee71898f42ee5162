SELECT norm_text, count(DISTINCT author_id) AS authors, count(DISTINCT post_id) AS posts,
       min(created_at) AS first_time, max(created_at) AS last_time
FROM (SELECT regexp_replace(regexp_replace(regexp_replace(lower(text), 'http[^ \t\n\x0B\f\r]*', '', 'g'),
                                           '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS norm_text,
             author_id, post_id, created_at
      FROM distinct_p WHERE NOT is_retweet)
WHERE norm_text <> '' GROUP BY norm_text HAVING count(DISTINCT author_id) >= 3
