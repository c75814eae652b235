"""Mix the sources of a corpus to target weights.

Every source gets a share of the words to take, in proportion to its weight but
never more than its own words a given number of times.  Documents are ordered
within their source by a random key made from their id, the words before each
one are found by prefix sums, and the source is cut where its share is reached.
A source smaller than its share is repeated whole before the cut.

The keys are spread evenly, so equal ranges of keys hold about equally many
documents: sums over the ranges come first, then sums within each range, and no
task sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridform.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
_KEY_BITS = 24


def word_count(text: Column) -> Column:
    """Number of runs without blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(total: int, sizes: Sequence[int], weights: Sequence[float],
              epochs: int = MAX_EPOCHS) -> list[Fraction]:
    """Split ``total`` by weight; no share passes ``epochs`` times its size.

    What a full source cannot take goes to the others by weight, until none is
    above its limit.  If all are full, the shares add up to less than ``total``.
    """
    shares = [Fraction(0)] * len(sizes)
    waiting = [k for k, w in enumerate(weights) if w > 0]
    left = Fraction(total)
    while waiting:
        unit = left / sum(Fraction(weights[k]) for k in waiting)
        full = [k for k in waiting if unit * Fraction(weights[k]) > epochs * sizes[k]]
        for k in full or waiting:
            shares[k] = Fraction(epochs * sizes[k]) if full else unit * Fraction(weights[k])
            left -= shares[k]
        waiting = [k for k in waiting if k not in full] if full else []
    return shares


def weights_in_turn(sources: list[str | None]) -> list[int]:
    """1, 2, 3, repeating."""
    return [1 + k % 3 for k in range(len(sources))]


def mix(docs: DataFrame, weights: Callable[[list[str | None]], Sequence[float]],
        size: Column, id_col: str = "doc_id", source_col: str = "source",
        total: int | None = None, epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` gets the sources in code-point order, null last, and returns
    their weights; ``size`` is a document's number of words and ``total`` the
    words to take, by default as many as the corpus has.  One row per row of
    ``docs``: ``id``, ``source``, ``size``, ``source_size``, ``target`` (the
    words wanted from the source), ``times`` (whole copies), ``part`` (words of
    one more copy, from its start) and ``taken`` (all words taken of it).

    Documents are whole but for the one at each source's cut, so a source gives
    its target, rounded to whole words.  The same ids give the same mix.
    Repeated rows count one by one, and an empty table gives an empty mix.  Only
    one row per source reaches the driver.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), 64 - _KEY_BITS)
    rows = materialize(docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").cast("string").alias("source"),
        size.cast("long").alias("size"), key.alias("key")))
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source))
    sizes = [r["size"] for r in found]
    shares = share_out(sum(sizes) if total is None else total, sizes,
                       weights([r.source for r in found]), epochs)
    plan = rows.sparkSession.createDataFrame(
        [(k, r.source, r["size"], float(s), round(s)) for k, (r, s) in enumerate(zip(found, shares))],
        "number int, source string, source_size long, target double, budget long")
    ranges = max(1, math.isqrt(sum(r.n for r in found)))

    own = rows.withColumnRenamed("source", "own_source")
    placed = (own.join(F.broadcast(plan), F.col("own_source").eqNullSafe(F.col("source")))
              .withColumn("range", F.shiftright(F.col("key") * ranges, _KEY_BITS)))
    parts = placed.groupBy("number", "range").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("number").orderBy("range")
    starts = parts.select("number", "range", (F.sum("words").over(in_order) - F.col("words")).alias("start"))
    inside = (Window.partitionBy("number", "range").orderBy("key", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.col("start") + F.sum("size").over(inside) - F.col("size")
    rounds = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0)
    rest = F.col("budget") - rounds * F.col("source_size")
    more = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    whole = (F.col("size") > 0) & (more == F.col("size"))
    return placed.join(starts, ["number", "range"]).select(
        "id", "source", "size", "source_size", "target",
        (rounds + whole.cast("long")).cast("int").alias("times"),
        F.when(whole, 0).otherwise(more).alias("part"),
        (rounds * F.col("size") + more).alias("taken"))


def mixed_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, the last copy of a
    document at the cut with its first words only.  Ids must be unique."""
    copies = F.concat(F.array_repeat(F.lit(None).cast("long"), F.col("times")),
                      F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")))
    taken = mixed.select(F.col("id").alias("_id"), F.explode(copies).alias("_part"))
    text = F.col(f"`{text_col}`")
    # Every word with the blanks before it, so that the pieces join unchanged.
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), 0), 1,
                                 F.col("_part").cast("int")), "")
    return docs.join(taken, docs[f"`{id_col}`"] == F.col("_id")).select(*[
        F.when(F.col("_part").isNull(), text).otherwise(start).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns])
