"""Letter-frequency word scores.

Words are the distinct five-letter a-z tokens of a text column.  Letter counts are taken
over the words whose letters are all different; a word's score is the sum of its
letters' frequencies (integer counts summed, divided once by the total, so words with
the same letters get exactly the same score).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeside.functions.text import has_distinct_letters, letters, word_tokens
from lakeside.operators.relational import extreme_rows


def candidate_words(docs: DataFrame, text: str = "text", length: int = 5) -> DataFrame:
    """Distinct lower-cased tokens of exactly ``length`` letters a-z.

    Tokens are filtered before the distinct, so only candidate words are shuffled, and
    each task de-duplicates its own words first."""
    toks = docs.select(F.explode(word_tokens(text)).alias("word"))
    return toks.where(F.col("word").rlike(f"^[a-z]{{{length}}}$")).distinct()


def distinct_char_words(words: DataFrame, word: str = "word") -> DataFrame:
    """Words in which no letter repeats."""
    return words.where(has_distinct_letters(word)).select(word)


def letter_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of each letter over ``words`` and its share of all letters.

    The result has at most one row per letter of the alphabet, so the total is a window
    over that small table."""
    counts = (words.select(F.explode(letters(word)).alias("letter"))
              .where(F.col("letter").rlike("^[a-z]$"))
              .groupBy("letter").agg(F.count(F.lit(1)).alias("letter_count")))
    total = F.sum("letter_count").over(Window.partitionBy())
    return counts.withColumn("probability", F.col("letter_count") / total)


def score_words(words: DataFrame, counts: DataFrame, word: str = "word") -> DataFrame:
    """Score each word by the summed frequencies of its letters; letters without a
    frequency add 0.

    ``counts`` has one row per letter (at most 26 for a-z, checked), so it is brought
    to the driver as a literal map and scoring needs no join or shuffle."""
    rows = counts.select("letter", "letter_count").collect()
    if len(rows) > 1000:
        raise ValueError("letter table is not a per-letter table")
    total = sum(r.letter_count for r in rows)
    if not rows:
        return words.select(word, F.lit(0.0).alias("score"))
    table = F.create_map(*[x for r in rows for x in (F.lit(r.letter), F.lit(r.letter_count))])
    summed = F.aggregate(letters(word), F.lit(0).cast("long"),
                         lambda acc, ch: acc + F.coalesce(F.try_element_at(table, ch), F.lit(0).cast("long")))
    return words.select(word, (summed / F.lit(float(total))).alias("score"))


def top_words(scored: DataFrame, k: int = 5, exclude: Iterable[str] = (), word: str = "word") -> DataFrame:
    """The ``k`` best-scored words (ties by word) that use none of ``exclude``, ranked 1..k."""
    ex = list(exclude)
    if ex:
        scored = scored.where(~F.arrays_overlap(letters(word), F.array(*[F.lit(c) for c in ex])))
    best = extreme_rows(scored, "score", k, largest=True, tiebreak=[word])
    return best.select(F.col("rank").cast("int"), word, "score")
