"""Group spelling variants of words that differ by one character.

Asymmetric chunks find the pairs.  The shorter word is cut into two disjoint
chunks; the other word offers its grams at the places where a chunk can lie.  One
edit leaves a chunk whole, and moves it by one place at most.  The rest of the
two words still differs by that one edit, so it is halved and matched by the same
rule: the words share all but a quarter of their letters.  Without that second
step, common beginnings and endings would pair too many words.  Pairs that share
such a key are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """One row per run of letters of that length or more, with its document.

    Adds ``word``, the run with A to Z lower-cased; a null text has no runs.
    """
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"{LETTERS}{{{least_length},}}"), 0)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "word")]
    run = F.col("word")
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn(
        "word", F.when(run.rlike("[A-Z]"), F.translate(run, _UPPER, _UPPER.lower())).otherwise(run))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words that are long and frequent enough; null is none."""
    return (words.where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _keys(word: Column, length: Column, longer: int) -> Column:
    """A word without each quarter in turn, as numbers.

    The quarters are those of a word of ``length`` characters; with ``longer`` 1
    the given word has one character more, which lies in the quarter left out.
    """
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half,
            half + F.floor((length - half) / 2).cast("int"), length]
    return F.array(*[F.xxhash64(F.lit(k), length, F.substring(word, F.lit(1), cuts[k]),
                                F.substring(word, cuts[k + 1] + 1 + longer, length))
                     for k in range(4)])


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words (a, n_a, b, n_b) with exactly one character inserted,
    deleted or replaced, each pair once.  ``words`` holds distinct (word, n)."""
    length = F.length("word")
    same, longer = _keys(F.col("word"), length, 0), _keys(F.col("word"), length - 1, 1)
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(same).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"),
                         F.explode(F.concat(same, longer)).alias("key"))
    return (chunks.join(grams, "key")
            .where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
            .where(F.levenshtein("a", "b", 1) == 1)
            .select("a", "n_a", "b", "n_b").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) links to their ends: (word, root).

    Links must not run in circles.  Each step doubles the distance followed.
    """
    forms = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(forms.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        forms = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return forms


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word with the form it is a variant of.

    ``counts`` holds distinct words and their occurrences ``n``.  A word's
    ``form`` is its most frequent near word (ties: first in code-point order), if
    that occurs at least ``ratio`` times as often, else null; ``ratio`` is above
    1.  ``root`` is the last form reached from the word.  Also returns ``n``,
    ``n_near`` (number of near words) and ``form_n``.  An empty table gives an
    empty result.
    """
    counts = materialize(counts.select("word", "n"))
    pairs = near_pairs(counts)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))))
    best = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                    F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return (counts.join(found, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
