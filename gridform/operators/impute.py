"""Nearest-neighbour imputation of categorical model predictors.

A row missing some predictors takes, for each missing one, the most common
value among the ``k`` donors of its fit (rows with every predictor) that
are nearest by Gower distance: the share of the row's observed predictors
on which the donor differs.  Donors at equal distance are taken in order of
the imputed value, and a tie in the mode goes to the smallest value.

No pair of rows is ever formed.  With categorical predictors the distance
depends only on which observed predictors match, so donors are counted per
(match pattern, value) by equi-joins on the matched columns, exact-pattern
counts follow by inclusion-exclusion, and the k nearest are read off these
counts.  Each row sees at most (values of the predictor) x 2^p counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.session import materialize

DEFAULT_NEIGHBOURS = 5


def _subsets(items):
    for r in range(len(items) + 1):
        yield from combinations(items, r)


def knn_impute(rows: DataFrame, fit_keys, predictors, k: int = DEFAULT_NEIGHBOURS
               ) -> DataFrame:
    """Rows with missing predictors filled from their fit's nearest donors."""
    fit_keys, predictors = list(fit_keys), list(predictors)
    complete = F.lit(True)
    for p in predictors:
        complete = complete & F.col(p).isNotNull()
    donors = rows.where(complete)
    # Stable ids for the (few) incomplete rows: written once, so a retried
    # task cannot renumber them.
    gaps = materialize(rows.where(~complete).withColumn(
        "_rid", F.monotonically_increasing_id()))
    # Donors alike in every predictor are counted once; all counts below add these up.
    alike = materialize(donors.groupBy(*fit_keys, *predictors).agg(F.count(F.lit(1)).alias("_n")))
    pieces = []
    for j in predictors:
        others = [p for p in predictors if p != j]
        need = gaps.where(F.col(j).isNull())
        for observed in _subsets(others):
            missing = [p for p in others if p not in observed]
            group = need
            for p in observed:
                group = group.where(F.col(p).isNotNull())
            for p in missing:
                group = group.where(F.col(p).isNull())
            # Counts of donors matching on each subset of the observed ones.
            for matched in _subsets(observed):
                counts = alike.groupBy(*fit_keys, *matched, j).agg(F.sum("_n").alias("_n"))
                part = group.select("_rid", *fit_keys, *matched).join(
                    counts, [*fit_keys, *matched], "inner")
                mask = sum(1 << observed.index(p) for p in matched)
                pieces.append(part.select(
                    "_rid", F.lit(j).alias("_pred"),
                    F.col(j).cast("string").alias("_value"),
                    F.lit(len(observed)).alias("_size"),
                    F.lit(mask).alias("_mask"), "_n"))
    if not pieces:
        return rows
    counts = pieces[0]
    for p in pieces[1:]:
        counts = counts.unionByName(p)
    width = len(predictors) - 1
    masks = range(1 << width)
    wide = counts.groupBy("_rid", "_pred", "_value", "_size").agg(
        *[F.sum(F.when(F.col("_mask") == m, F.col("_n"))).alias(f"_n{m}") for m in masks])
    # Exact pattern counts: donors matching exactly the predictors in S.
    exact = []
    for s in masks:
        terms = [((-1) ** (bin(t).count("1") - bin(s).count("1"))) * F.coalesce(F.col(f"_n{t}"), F.lit(0))
                 for t in masks if t & s == s]
        size = F.col("_size")
        matched = F.lit(bin(s).count("1"))
        dist = F.when(size == 0, F.lit(0.0)).otherwise((size - matched) / size)
        exact.append(F.struct(dist.alias("d"), sum(terms).alias("c"),
                              (F.lit(s) < F.pow(F.lit(2), size)).alias("ok")))
    cand = wide.select("_rid", "_pred", "_value", F.inline(F.array(*exact))).where(
        F.col("ok") & (F.col("c") > 0))
    w = Window.partitionBy("_rid", "_pred").orderBy("d", "_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    taken = cand.withColumn("_before", F.sum("c").over(w) - F.col("c")).withColumn(
        "_take", F.least(F.col("c"), F.lit(k) - F.col("_before"))).where(F.col("_take") > 0)
    votes = taken.groupBy("_rid", "_pred", "_value").agg(F.sum("_take").alias("_votes"))
    fills = votes.groupBy("_rid", "_pred").agg(
        F.min_by("_value", F.struct(-F.col("_votes"), F.col("_value"))).alias("_fill"))
    pivot = fills.groupBy("_rid").agg(
        *[F.max(F.when(F.col("_pred") == p, F.col("_fill"))).alias(f"_fill_{p}")
          for p in predictors])
    filled = gaps.join(pivot, "_rid", "left").withColumns({
        p: F.coalesce(F.col(p), F.col(f"_fill_{p}").cast(rows.schema[p].dataType))
        for p in predictors}).select(*rows.columns)
    return donors.unionByName(filled)
