SELECT handle, count(DISTINCT post_id) AS posts
FROM (SELECT post_id, unnest(list_distinct(list_transform(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1), lambda h: lower(h)))) AS handle
      FROM distinct_p)
GROUP BY handle ORDER BY posts DESC, handle LIMIT 20
