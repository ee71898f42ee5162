SELECT DISTINCT word, problem FROM (
  SELECT word, 'both_lists' AS problem FROM lex_entries WHERE list_name IN ('positive', 'negative')
    GROUP BY word HAVING count(DISTINCT list_name) > 1
  UNION ALL
  SELECT word, 'unmatchable' FROM lex_entries WHERE regexp_matches(word, '[^a-z0-9]')
  UNION ALL
  SELECT word, 'repeated' FROM lex_entries GROUP BY list_name, word HAVING count(*) > 1)
