"""Text cleaning and tokenising expressions.

Two tokenisers exist on purpose: keywords drop links, mentions and punctuation
and keep ASCII letter runs; sentiment tokens keep mentions and tags (``@good``
scores) and split at single spaces only.  They must not be shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java regular expressions define \s: space, tab, newline,
# vertical tab, form feed and carriage return.
LINK = r"http\S*"
MENTION = r"@\S*"
ASCII_PUNCT = r"\p{Punct}"
LETTER_RUN = r"[a-z]+"
# Characters stripped at both ends before sentiment tokenising: U+0000 to U+0020.
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
NOT_WORD_CHAR = r"[^a-zA-Z0-9\s]"
HANDLE = r"@([A-Za-z0-9_]+)"


def keyword_candidates(text: Column) -> Column:
    """Lower-case, drop links, mentions and ASCII punctuation, then take runs of a-z."""
    cleaned = F.lower(text)
    for pattern in (LINK, MENTION, ASCII_PUNCT):
        cleaned = F.regexp_replace(cleaned, pattern, "")
    return F.regexp_extract_all(cleaned, F.lit(LETTER_RUN), 0)


def sentiment_tokens(text: Column) -> Column:
    """Lower-case, strip control characters at the ends, drop non-word characters, split at spaces."""
    cleaned = F.regexp_replace(F.lower(text), EDGE_CONTROL, "")
    cleaned = F.regexp_replace(cleaned, NOT_WORD_CHAR, "")
    return F.split(cleaned, " ", -1)


def mention_handles(text: Column) -> Column:
    """Lower-cased handles of every '@name' in the text."""
    return F.transform(F.regexp_extract_all(text, F.lit(HANDLE), 1), lambda h: F.lower(h))


def normalized_text(text: Column) -> Column:
    """Text lower-cased, links removed, white-space runs collapsed to one space, trimmed."""
    cleaned = F.regexp_replace(F.lower(text), LINK, "")
    cleaned = F.regexp_replace(cleaned, r"\s+", " ")
    return F.regexp_replace(cleaned, r"\A | \z", "")


def distinct_lower_terms(terms: Column) -> Column:
    """Each distinct lower-cased element once (the unit term panels count)."""
    return F.array_distinct(F.transform(terms, lambda t: F.lower(t)))
