"""Word scores against SQL; batched labelling against a direct, unbatched run."""

import pytest

from lakeside.operators import sentiment, words
from lakeside.plans import text as T
from tests.compare import assert_same

CASES = [
    (T.distinct_letter_words, T.DISTINCT_LETTER_WORDS_SQL),
    (T.letter_counts, T.LETTER_COUNTS_SQL),
    (T.score_all_words, T.SCORE_ALL_WORDS_SQL),
    (T.word_letter_scores, T.WORD_LETTER_SCORES_SQL),
    (T.top_words_excluding, T.TOP_WORDS_EXCLUDING_SQL),
    (T.opening_word_information, T.OPENING_WORD_INFORMATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


def test_words_on_small_rows(spark):
    docs = spark.createDataFrame([("Crane crane, BRICK naïve résumé plant!",), ("glass abcde 12345 zebra",)], "text string")
    cand = sorted(r.word for r in words.candidate_words(docs).collect())
    assert cand == ["abcde", "brick", "crane", "glass", "plant", "zebra"]
    kept = words.distinct_char_words(words.candidate_words(docs))
    assert sorted(r.word for r in kept.collect()) == ["abcde", "brick", "crane", "plant", "zebra"]
    counts = {r.letter: r.letter_count for r in words.letter_counts(kept).collect()}
    assert counts["a"] == 4 and sum(counts.values()) == 25
    scored = {r.word: r.score for r in words.score_words(kept, words.letter_counts(kept)).collect()}
    assert scored["crane"] == pytest.approx(sum(counts[c] for c in "crane") / 25)


def test_labels_every_row_and_matches_by_index(spark):
    n = 101
    df = spark.createDataFrame([(i, "good day" if i % 3 else "bad day") for i in range(n)], "doc_id long, text string")

    def shuffled_scorer():
        base = sentiment.lexicon_scorer()

        def score(texts):
            res = list(base(texts))
            res.reverse()          # answers out of order
            return [r for r in res if r[0] != 7]   # one item missing from every call
        return score

    got = {r.doc_id: r.sentiment for r in sentiment.label_in_batches(df.repartition(4), "doc_id", "text",
                                                                      shuffled_scorer, 25).collect()}
    assert len(got) == n
    labelled = {k: v for k, v in got.items() if v is not None}
    assert all(v == ("POSITIVE" if k % 3 else "NEGATIVE") for k, v in labelled.items())
    assert len(labelled) >= n - 4 * (n // 25 + 1)


def test_review_sentiment_covers_all_docs(spark, sf):
    out = T.review_sentiment_batches(spark, sf)
    assert out.count() == spark.read.parquet(f"{sf}/documents.parquet").count()


def test_letters_without_probability_score_zero(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "letter string, letter_count long")
    w = spark.createDataFrame([("ab",), ("aé",), ("zz",)], "word string")
    got = {r.word: r.score for r in words.score_words(w, counts).collect()}
    assert got == {"ab": 1.0, "aé": 0.75, "zz": 0.0}


def plain_feedback(guess, hidden):
    return "".join("2" if g == h else "1" if g in hidden else "0" for g, h in zip(guess, hidden))


def test_word_games_follow_the_rules(spark, tiny):
    score = {r.letter: r.letter_count for r in T.letter_counts(spark, tiny).collect()}
    games = {r.word: r for r in T.word_game_backtest(spark, tiny).collect()}
    assert set(games) == {r.word for r in T.distinct_letter_words(spark, tiny).collect()}
    for word in sorted(games)[::7]:
        possible, guesses = sorted(games), []
        while not guesses or guesses[-1] != word:
            guesses.append(min(possible, key=lambda w: (-sum(score[c] for c in w), w)))
            possible = [w for w in possible if plain_feedback(guesses[-1], w) == plain_feedback(guesses[-1], word)]
        assert (games[word].guesses, games[word].guess_count) == (guesses, len(guesses))


def test_word_games_without_words_and_with_one(spark):
    for made in ([], [("crane",)]):
        kept = spark.createDataFrame(made, "word string")
        assert [tuple(r) for r in T.wordgame.guess_information(kept).collect()] == [(w, 1, 1, 0.0) for w, in made]
        assert [tuple(r) for r in T.wordgame.play_by_frequency(kept, words.letter_counts(kept)).collect()] == [(w, 1, [w]) for w, in made]


def test_learned_sentiment_agrees_with_held_out_ratings(spark, sf):
    stars = {r.review_id: r.stars for r in spark.read.parquet(f"{sf}/reviews.parquet").collect()}
    rows = T.review_sentiment_learned(spark, sf).collect()
    assert {r.review_id for r in rows} == set(stars) and len(rows) == len(stars)
    for label, wanted in (("POSITIVE", (4, 5)), ("NEGATIVE", (1, 2))):
        own = [r.sentiment == label for r in rows if r.review_id % 5 == 0 and r.sentiment and stars[r.review_id] in wanted]
        assert sum(own) > 0.75 * len(own) > 0


def test_learned_sentiment_on_small_rows(spark):
    # reviews made up for the test
    rated = spark.createDataFrame([("Fine zib", True), ("fine, and zib!", True), ("not fine wug", False), ("WUG not fine", False)], "text string, praise boolean")
    texts = spark.createDataFrame([(1, "  ZIB "), (2, "zib"), (3, "wug"), (4, None), (5, "12 !"), (6, "unseen"), (7, "Not fine")], "id int, text string")
    got = {r.id: r.score for r in sentiment.score_texts(texts, "id", "text", sentiment.learn_word_scores(rated, "text", "praise")).collect()}
    assert got[1] == got[2] > 0.5 > got[3] and got[7] < 0.5 and (got[4], got[5], got[6]) == (None, None, 0.5)
    one_sided = sentiment.learn_word_scores(rated.where("praise"), "text", "praise")
    assert {r.score for r in sentiment.score_texts(texts, "id", "text", one_sided).collect()} == {None}
