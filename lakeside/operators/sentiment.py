"""Batched sentiment labelling.

A scorer labels a list of texts at once and answers with ``(index, label)`` pairs that
may come back in any order or miss items; labels are matched back by index, and a
missing item gets a null label.  Each task builds one scorer and feeds it ``batch_size``
rows per call from its Arrow batches, so every row is labelled, including the last short
batch of a partition.

Where ratings are at hand, :func:`learn_word_scores` finds out how each word praises or blames, and
:func:`score_texts` adds the scores up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.sources.files import stored

Scorer = Callable[[Sequence[str]], Sequence[tuple[int, str]]]

# Small illustrative English lexicon for the offline scorer.
POSITIVE_WORDS = frozenset("""good great excellent happy love loved lovely wonderful best fine nice pleasant
glad superb brilliant enjoy enjoyed perfect fantastic amazing delight delighted calm bright kind""".split())
NEGATIVE_WORDS = frozenset("""bad poor terrible awful sad hate hated worst broken angry fail failed failure
horrible ugly boring dull slow wrong problem problems pain painful noisy dirty rude""".split())

_WORD = re.compile(r"[^\W\d_]+")


def lexicon_scorer() -> Scorer:
    """An offline scorer: counts lexicon words over the whole text of each item."""

    def score(texts: Sequence[str]) -> list[tuple[int, str]]:
        out = []
        for i, t in enumerate(texts):
            if t is None:
                continue
            words = _WORD.findall(t.lower())
            pos = sum(w in POSITIVE_WORDS for w in words)
            neg = sum(w in NEGATIVE_WORDS for w in words)
            if pos and neg:
                label = "MIXED"
            elif pos:
                label = "POSITIVE"
            elif neg:
                label = "NEGATIVE"
            else:
                label = "NEUTRAL"
            out.append((i, label))
        return out

    return score


def label_in_batches(df: DataFrame, key: str, text: str, scorer_factory: Callable[[], Scorer] = lexicon_scorer,
                     batch_size: int = 25, label: str = "sentiment") -> DataFrame:
    """Label every row's ``text`` with ``scorer_factory()``, ``batch_size`` rows per call.

    Runs as ``mapInPandas``: rows move to Python in Arrow batches, and only the key and
    text columns are sent.  Output: ``key``, ``label``."""
    key_type = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for pdf in batches:
            labels: list[str | None] = [None] * len(pdf)
            texts = pdf[text].tolist()
            for start in range(0, len(texts), batch_size):
                chunk = texts[start:start + batch_size]
                for idx, lab in scorer(chunk):
                    if 0 <= idx < len(chunk):
                        labels[start + idx] = lab
            yield pd.DataFrame({key: pdf[key], label: labels})

    return df.select(key, text).mapInPandas(run, f"{key} {key_type}, {label} string")


#: Word scores are kept as whole numbers of this size, so that sums don't depend on their order.
PRECISION = 1_000_000


def opinion_words(text: str) -> Column:
    """The distinct words of a text in lower case; a negation is one word with the word it stands before."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")
    joined = F.regexp_replace(plain, r"(?<=^| )(not|never|no) ", "$1_")
    return F.array_distinct(F.filter(F.split(joined, " "), lambda w: w != ""))


def learn_word_scores(rated: DataFrame, text: str, positive: str) -> DataFrame:
    """``word`` and ``score``: how much more often texts that praise (``positive`` is true) use a word than those that
    blame, as a logarithm.  Empty if either kind is missing.  Words seen once say nothing and are left out."""
    praise = F.sum(F.col("praise").cast("long"))
    texts = rated.select(F.col(positive).alias("praise"), opinion_words(text).alias("words"))
    good, every = texts.agg(F.coalesce(praise, F.lit(0)), F.count("praise")).first()
    counts = texts.select("praise", F.explode("words").alias("word")).groupBy("word").agg(praise.alias("good"), F.count("*").alias("n"))
    share = lambda n, of: (n + 1) / F.lit(of + 2.0)
    score = F.log(share(F.col("good"), good)) - F.log(share(F.col("n") - F.col("good"), every - good))
    return counts.where((F.col("n") > 1) & F.lit(0 < good < every)).select("word", F.round(score * PRECISION).cast("long").alias("score"))


def score_texts(texts: DataFrame, key: str, text: str, scores: DataFrame) -> DataFrame:
    """``key`` and ``score``, the chance from 0 to 1 that the text praises; null for a text without letters, and for
    all if ``scores`` is empty.  ``key`` names a row."""
    scores = stored(scores, "word-scores")  # Spark then broadcasts them if they are small
    words = texts.select(key, F.explode(opinion_words(text)).alias("word"))
    sums = words.join(scores, "word", "left").groupBy(key).agg(F.coalesce(F.sum("score"), F.lit(0)).alias("sum"))
    known = F.lit(not scores.isEmpty())
    return texts.select(key).join(sums, key, "left").select(key, F.when(known, 1 / (1 + F.exp(-F.col("sum") / PRECISION))).alias("score"))
