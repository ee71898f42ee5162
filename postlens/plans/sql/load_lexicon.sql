SELECT word, polarity FROM lex
