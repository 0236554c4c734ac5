"""Quality filtering by weak supervision, in DataFrame functions only.

Each rule looks at one trait of a text and votes good (1) or bad (-1), or
abstains (0). Nobody labels anything: expectation-maximisation over how often
each combination of votes occurs estimates how reliable each rule is, and a text
stays when the votes, weighted by that, make good quality the likelier case.
A fixed base test on length and repetition comes before the votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import SPACE, free_name, ids_and_texts, read_documents, store

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
#: Very common short words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that with for as are by on an be it or "
    "le la les de des et un une du en que est dans pour "
    "der die das und ist ein nicht mit den von zu auf "
    "el los las y una por con para es se del al"
).split()
#: Letters, perhaps with marks inside, and at most one mark at the end.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}[\p{L}'-]*[.,;:!?]?(?![^\x20\x09-\x0D])"
ROUNDS = 40


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return _once(hashes, lambda h: F.zip_with(
        h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _windows(words: Column) -> Column:
    """A hash of each run of eight words, in order: of words, then of pairs, then of fours."""
    hashes = reduce(_joined, (1, 2, 4), F.transform(words, lambda w: F.xxhash64(w)))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _repeated_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more in the text."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        twice = F.filter(s, lambda w, j: (F.get(s, j - 1)["h"] == w["h"]) | (F.get(s, j + 1)["h"] == w["h"]))
        return F.sort_array(F.transform(twice, lambda w: w["i"]))

    covered = F.aggregate(
        _once(placed, starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, i: F.struct((sofar["n"] + i + WINDOW - F.greatest(sofar["end"], i)).alias("n"),
                                  (i + WINDOW).alias("end")),
        lambda sofar: sofar["n"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(0)


def _counts(text: Column, words: Column, windows: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": without(SYMBOLS),
        "n_lines": F.size(lines),
        "n_distinct_lines": F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(windows),
        "n_capitals": without("[A-Z]+"),
        "n_digits": without("[0-9]+"),
        "n_marks": without("[!?]+"),
        "n_plain": F.regexp_count(text, F.lit(PLAIN_WORD)),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stop_words": F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))),
    }


def _votes(t: dict[str, Column]) -> dict[str, Column]:
    """Each rule's vote. A trait between its two bounds makes the rule abstain."""
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))

    def low_is_good(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    length = share(t["word_chars"], t["n_words"])
    variety = t["n_distinct_words"] / F.sqrt(F.greatest(t["n_words"], F.lit(1)))  # hardly depends on the length
    return {
        "symbols": low_is_good(share(t["n_symbols"], t["n_words"]), 0.05, 0.3),
        "odd_words": low_is_good(1 - share(t["n_plain"], t["n_words"]), 0.15, 0.4),
        "capitals": low_is_good(share(t["n_capitals"], t["word_chars"]), 0.15, 0.4),
        "digits": low_is_good(share(t["n_digits"], t["word_chars"]), 0.1, 0.3),
        "marks": low_is_good(share(t["n_marks"], t["n_words"]), 0.1, 0.3),
        "repeated_lines": low_is_good(share(t["n_lines"] - t["n_distinct_lines"], t["n_lines"]), 0.1, 0.4),
        "repeated_words": low_is_good(share(t["n_repeat_words"], t["n_words"]), 0.05, 0.2),
        "variety": F.when(variety >= 3, 1).when((variety <= 2) & (t["n_words"] >= MIN_WORDS), -1).otherwise(0),
        "word_length": F.when(length.between(3, 10), 1).when(~length.between(2, 15), -1).otherwise(0),
        "stop_words": F.when(t["n_stop_words"] >= 3, 1).when(
            (t["n_stop_words"] == 0) & (t["n_words"] >= MIN_WORDS), -1).otherwise(0),
    }


def _table(weights: list[float]) -> Column:
    """One array value, so that Spark runs the same compiled code for any weights."""
    return F.expr(f"array({', '.join(f'{w!r}D' for w in weights)})")


def _probability(votes: Column, rules: list[str], table: Column) -> Column:
    """``table``: the prior, then for each rule what a bad vote, none and a good one add to the log-odds."""
    terms = (F.get(table, votes[r].cast("int") + (3 * k + 2)) for k, r in enumerate(rules))
    return 1 / (1 + F.exp(-reduce(add, terms, F.get(table, F.lit(0)))))


def learn_accuracies(votes: DataFrame, column: str) -> list[float]:
    """The weights of the votes as log-odds for good quality, in the order of _probability.

    A rule is taken to be better than chance, so a good vote never counts
    against a text nor a bad vote for it. At first a bad vote outweighs several
    good ones, since any one fault can spoil a text. The votes are counted by
    combination first; the rounds read only that small table. Without rows the
    first weights stay.
    """
    rules = votes.select(f"{column}.*").columns
    weights = [0.0] + [-2.0, 0.0, 0.5] * len(rules)
    patterns = store(votes.groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n")).coalesce(1), "votes")
    v, n, good = F.col("v"), F.col("n"), F.col("good")
    expected = n * _probability(v, rules, F.col("weights"))
    totals = [F.sum(F.when(v[r] == vote, weight).otherwise(0.0)) for r in rules for vote in (-1, 1)
              for weight in (good, n - good)] + [F.sum(good), F.sum(n - good)]
    odds = lambda a, b: math.log((a + 1) / (b + 1))
    for _ in range(ROUNDS):
        sums = list(patterns.withColumn("weights", _table(weights)).withColumn("good", expected).agg(*totals).first())
        if sums[-1] is None:
            break
        was, weights = weights, [odds(*sums[-2:])]
        for k in range(0, 4 * len(rules), 4):
            bad_vote, good_vote = sums[k:k + 2], sums[k + 2:k + 4]
            cast = odds(*map(add, bad_vote, good_vote))  # of the texts on which the rule votes
            weights += [min(0.0, odds(*bad_vote) - cast), 0.0, max(0.0, odds(*good_vote) - cast)]
        if max(abs(a - b) for a, b in zip(was, weights)) < 0.05:
            break
    return weights


def judge(docs: DataFrame, text_col: str = "text", result: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``result``: the counts, base_failed, probability and kept.

    NULL text counts as empty and fails the base test, as any text of fewer than
    MIN_WORDS words does. Each row is judged by its own text, so repeated rows
    get the same verdict. All columns are kept; ``result`` must be a new name.
    """
    text, words, windows, votes, mark = (
        free_name(docs, n) for n in ("whole_text", "words", "windows", "votes", "trait"))
    named = lambda name: f"{mark}:{name}"  # flat columns: fields of a struct would be worked out at each use
    split = docs.withColumn(text, F.coalesce(docs[text_col], F.lit(""))).withColumn(
        words, F.array_remove(F.split(F.col(text), SPACE + "+", -1), "")).withColumn(windows, _windows(F.col(words)))
    counts = _counts(F.col(text), F.col(words), F.col(windows))
    t = {name: F.col(named(name)) for name in counts}
    rules = _votes(t)
    cast = store(
        split.withColumns({named(name): c.cast("long") for name, c in counts.items()}).drop(text, words, windows)
        .withColumn(votes, F.struct(*(c.cast("byte").alias(name) for name, c in rules.items()))), "judged")
    failed = (t["n_words"] < MIN_WORDS) | (100 * t["n_repeat_words"] > MAX_REPEAT_PERCENT * t["n_words"])
    likely = _probability(F.col(votes), list(rules), _table(learn_accuracies(cast.select(votes), votes)))
    return cast.withColumn(result, F.struct(
        *(c.alias(name) for name, c in t.items()), (t["n_lines"] - t["n_distinct_lines"]).alias("n_dup_lines"),
        failed.alias("base_failed"), likely.alias("probability"), (~failed & (likely >= 0.5)).alias("kept"),
    )).drop(votes, *map(named, counts))


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base test and are likelier good than bad."""
    result = free_name(docs, "quality")
    return judge(docs, text_col, result).filter(F.col(result)["kept"]).drop(result)


def mark_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and whether it is good enough to keep."""
    return judge(ids_and_texts(read_documents(spark, root)).select("doc_id", "text")).select(
        "doc_id", *(f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")))
