"""A guessing game with words of five different letters.

A guess is answered letter by letter: the hidden word has the letter at this place (2), at another one (1),
or not at all (0).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeside.operators.words import score_words
from lakeside.sources.files import stored

LENGTH = 5


def _requirements(word: str) -> Column:
    """What can be asked of a hidden word by the letters of ``word``: 243 numbers.

    For each place nothing is asked, or that its letter is contained, or that it is at this place.  The position in
    the array, written with the base 3, has a digit for each place."""
    asked = F.array(F.lit(0).cast("long"))
    for place in range(LENGTH):
        letter = f"(ascii(substring({word}, {place + 1}, 1)) - 97)"
        asked = _with(asked, _asked_too(F.expr(f"shiftleft(1L, {letter})"), F.expr(f"shiftleft({letter} + 1L, {26 + 5 * place})")))
    return asked


def _asked_too(contained: Column, placed: Column) -> Callable[[Column], Column]:
    return lambda known: F.concat(known, F.transform(known, lambda k: k + contained), F.transform(known, lambda k: k + placed))


def _only_so_much(step: int) -> Callable[[Column], Column]:
    """Takes from each count the words that fulfil more at one place, which has the digit worth ``step``."""
    more = lambda known, at: F.when(F.floor(at / step) % 3 < 2, F.element_at(known, at + step + 1)).otherwise(0)
    return lambda known: F.transform(known, lambda n, at: n - more(known, at))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def guess_information(words: DataFrame) -> DataFrame:
    """For each word as the first guess: how many answers it can get, for how many hidden words the most
    frequent one is given, and the information of the answer in bits.

    ``words`` has distinct words of five different letters, a to z, each of them equally likely to be hidden.  No
    word is compared with another one.  All words are counted by what they fulfil: how many contain a letter,
    how many have it at a place.  Those that have it elsewhere are the difference, as are those that lack it."""
    asked = words.select("word", F.posexplode(_requirements("word")).alias("at", "asked"))
    fulfilled = asked.groupBy("asked").agg(F.count("*").alias("n"))
    counts = asked.join(fulfilled, "asked").groupBy("word").agg(
        F.max("n").alias("all"), F.transform(F.array_sort(F.collect_list(F.struct("at", "n"))), lambda x: x["n"]).alias("counts"))
    answers = F.col("counts")
    for place in range(LENGTH):
        answers = _with(answers, _only_so_much(3**place))
    found = counts.select("word", "all", F.filter(answers, lambda n: n > 0).alias("groups"))
    bits = F.aggregate("groups", F.lit(0.0), lambda total, n: total + n / F.col("all") * F.log2(F.col("all") / n))
    return found.select("word", F.size("groups").cast("long").alias("feedback_count"), F.array_max("groups").alias("largest_group"), bits.alias("information_bits"))


def feedback(guess: str, hidden: str) -> Column:
    """The answer to ``guess`` as five digits."""
    letters = [F.substring(guess, i, 1) for i in range(1, LENGTH + 1)]
    return F.concat(*[F.when(letter == F.substring(hidden, i, 1), "2").when(F.contains(hidden, letter), "1").otherwise("0")
                      for i, letter in enumerate(letters, 1)])


def play_by_frequency(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Play one game for each hidden word: ``word``, ``guess_count`` and the ``guesses``.

    Each guess is the possible word with the most frequent letters by ``counts``, ties by the alphabet.  Games that got
    the same answers so far have the same possible words, which are their own hidden words; so all games of
    such a group make the same guess.  Each round is a grouping and a join, and there are as many as the longest game has guesses."""
    games = stored(score_words(words, counts).select("word", "score", F.lit("").alias("answers"), F.array().cast("array<string>").alias("guesses")), "word-games")
    ended = []
    while not games.isEmpty():
        guesses = games.groupBy("answers").agg(F.min_by("word", F.struct(-F.col("score"), "word")).alias("guess"))
        games = stored(games.join(guesses, "answers").select(
            "word", "score", F.concat("answers", feedback("guess", "word")).alias("answers"), F.concat("guesses", F.array("guess")).alias("guesses")), "word-games")
        right = F.endswith("answers", F.lit("2" * LENGTH))
        ended.append(games.where(right))
        games = games.where(~right)
    every = reduce(DataFrame.unionByName, ended, games)
    return every.select("word", F.size("guesses").alias("guess_count"), "guesses")
