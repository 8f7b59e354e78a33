"""Text expressions: word tokens and letter arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split on any run of characters that are not Unicode letters, so a non-ASCII word is
# never cut into ASCII fragments.
NON_LETTERS = r"[^\p{L}]+"


def word_tokens(text) -> Column:
    """Lower-cased tokens of a text, split on non-letters (an array; may hold '')."""
    t = F.col(text) if isinstance(text, str) else text
    return F.split(F.lower(t), NON_LETTERS)


def letters(word) -> Column:
    """The characters of a word as an array."""
    w = F.col(word) if isinstance(word, str) else word
    return F.split(w, "")


def has_distinct_letters(word) -> Column:
    """True when no character of the word repeats."""
    w = F.col(word) if isinstance(word, str) else word
    return F.size(F.array_distinct(letters(w))) == F.length(w)
