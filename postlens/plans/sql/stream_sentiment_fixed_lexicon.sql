WITH lex1 AS (
  SELECT DISTINCT line AS word, CASE list_name WHEN 'positive' THEN 1 ELSE -1 END AS polarity FROM opinion_lexicon
  WHERE revision = 1 AND list_name IN ('positive', 'negative')
    AND NOT starts_with(line, ';') AND NOT regexp_full_match(line, '[ \t\n\x0B\f\r]*')),
w1 AS (SELECT coalesce((SELECT list(word) FROM lex1 WHERE polarity = 1), []) AS pw,
              coalesce((SELECT list(word) FROM lex1 WHERE polarity = -1), []) AS nw),
h AS (SELECT t.post_id AS id, t.created_at AS time,
             len(list_filter(t.s_tokens, lambda x: x <> '' AND list_contains(w1.pw, x))) AS p,
             len(list_filter(t.s_tokens, lambda x: x <> '' AND list_contains(w1.nw, x))) AS n
      FROM tokens t CROSS JOIN w1)
SELECT id, time, tanh((p - n)::DOUBLE) AS score,
       CASE WHEN tanh((p - n)::DOUBLE) > 0.3 THEN 'Positive' WHEN tanh((p - n)::DOUBLE) < 0.3 THEN 'Negative' ELSE 'Neutral' END AS sentiment
FROM h
