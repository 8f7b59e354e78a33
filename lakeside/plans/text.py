"""Word-score and labelling jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeside.operators import sentiment, wordgame, words
from lakeside.sources.files import stored
from lakeside.sources.tables import load_table

EXCLUDED_LETTERS = "arose"


def english_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = load_table(spark, tables_dir, "documents").where(F.col("lang") == "en")
    return words.candidate_words(docs, "text")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.distinct_char_words(english_words(spark, tables_dir))


# DuckDB: candidate words, kept words and letter counts.
WORDS_CTE = r"""
toks AS (SELECT DISTINCT t AS word FROM (
           SELECT unnest(regexp_split_to_array(lower(text), '[^\p{L}]+')) AS t FROM documents WHERE lang = 'en')
         WHERE regexp_full_match(t, '[a-z]{5}')),
kept AS (SELECT word FROM toks WHERE length(list_distinct(string_split(word, ''))) = 5),
lc AS (SELECT letter, count(*) AS letter_count FROM (SELECT unnest(string_split(word, '')) AS letter FROM kept)
       GROUP BY letter),
tot AS (SELECT sum(letter_count) AS total FROM lc),
scores AS (SELECT w.word, sum(lc.letter_count) / (SELECT total FROM tot) AS score
           FROM (SELECT word, unnest(string_split(word, '')) AS letter FROM kept) w JOIN lc USING (letter)
           GROUP BY w.word)"""

DISTINCT_LETTER_WORDS_SQL = f"WITH {WORDS_CTE} SELECT word FROM kept"


def distinct_letter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-letter English words in which no letter repeats."""
    return kept_words(spark, tables_dir)


LETTER_COUNTS_SQL = f"""WITH {WORDS_CTE}
SELECT letter, letter_count, letter_count / (SELECT total FROM tot) AS probability FROM lc"""


def letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter occurrences over the kept words, with each letter's probability."""
    return words.letter_counts(kept_words(spark, tables_dir))


SCORE_ALL_WORDS_SQL = f"WITH {WORDS_CTE} SELECT word, score FROM scores"


def score_all_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept word scored by the summed probabilities of its letters."""
    kept = stored(kept_words(spark, tables_dir), "kept-words")  # the texts are read once
    return words.score_words(kept, words.letter_counts(kept))


WORD_LETTER_SCORES_SQL = f"""WITH {WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY score DESC, word) AS INTEGER) AS rank, word, score FROM scores
ORDER BY score DESC, word LIMIT 5"""


def word_letter_scores(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-scored kept words, ranked."""
    return words.top_words(score_all_words(spark, tables_dir), k)


TOP_WORDS_EXCLUDING_SQL = f"""WITH {WORDS_CTE}
SELECT CAST(row_number() OVER (ORDER BY score DESC, word) AS INTEGER) AS rank, word, score FROM scores
WHERE NOT regexp_matches(word, '[{EXCLUDED_LETTERS}]')
ORDER BY score DESC, word LIMIT 5"""


def top_words_excluding(spark: SparkSession, tables_dir: str, excluded: str = EXCLUDED_LETTERS,
                        k: int = 5) -> DataFrame:
    """The ``k`` best words using none of the ``excluded`` letters; scores are those of
    all kept words, not recomputed."""
    return words.top_words(score_all_words(spark, tables_dir), k, exclude=list(excluded))


OPENING_WORD_INFORMATION_SQL = f"""WITH {WORDS_CTE},
answer AS (SELECT g.word, concat({', '.join(
    f"CASE WHEN g.word[{i}] = h.word[{i}] THEN '2' WHEN contains(h.word, g.word[{i}]) THEN '1' ELSE '0' END" for i in range(1, 6))}) AS f
  FROM kept g, kept h),
n AS (SELECT word, f, count(*) AS n, (SELECT count(*) FROM kept) AS total FROM answer GROUP BY word, f)
SELECT word, count(*) AS feedback_count, max(n) AS largest_group, sum(n / total * log2(total / n)) AS information_bits FROM n GROUP BY word"""


def opening_word_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the answer to each word tells on average if it is the first guess of a word game."""
    return wordgame.guess_information(stored(kept_words(spark, tables_dir), "kept-words"))


def word_game_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The guesses that the most frequent letters lead to, for every hidden word."""
    kept = stored(kept_words(spark, tables_dir), "kept-words")
    return wordgame.play_by_frequency(kept, words.letter_counts(kept))


def review_sentiment_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label of every document, 25 texts per scorer call (offline lexicon
    scorer; pass another factory to :func:`sentiment.label_in_batches` for a service)."""
    docs = load_table(spark, tables_dir, "documents")
    return sentiment.label_in_batches(docs, "doc_id", "text", sentiment.lexicon_scorer, batch_size=25)


def review_sentiment_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every review by what rated reviews with the same words thought; a fifth of the ratings is held out."""
    reviews = load_table(spark, tables_dir, "reviews").select("review_id", "stars", "review_text")
    rated = reviews.where(F.col("stars").isin(1, 2, 4, 5) & (F.col("review_id") % 5 != 0)).withColumn("praise", F.col("stars") > 3)
    scored = sentiment.score_texts(reviews, "review_id", "review_text", sentiment.learn_word_scores(rated, "review_text", "praise"))
    label = F.when(F.col("score") >= 0.5, "POSITIVE").when(F.col("score") < 0.5, "NEGATIVE")
    return scored.select("review_id", label.alias("sentiment"), "score")
