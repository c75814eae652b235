"""Betting odds as chances, and a margin model tested on later seasons."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.functions.numbers import strip_ws

PREDICTORS = ("home_offense_rating", "home_defense_rating", "away_offense_rating",
              "away_defense_rating", "elo_gap")
LEAST_TRAINING_ROWS = 30


def moneyline(text: Column) -> Column:
    """A moneyline as a number; null unless a whole number of 100 or more, either way."""
    value = F.when(strip_ws(text).rlike(r"^[+-]?[0-9]+$"), strip_ws(text).cast("double"))
    return F.when(F.abs(value) >= 100, value)


def implied_chance(line: Column) -> Column:
    """Chance at which a bet at this moneyline breaks even."""
    return F.when(line > 0, 100 / (line + 100)).otherwise(-line / (100 - line))


def moneyline_calibration(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Per provider and tenth of the implied home chance: quotes, their mean
    chance, how often the home team won, and the provider's mean margin."""
    quotes = (lines.select("game_id", "line_seq", "provider", implied_chance(moneyline(F.col("home_moneyline"))).alias("h"),
                           implied_chance(moneyline(F.col("away_moneyline"))).alias("a"))
              .where("h is not null and a is not null").dropDuplicates(["game_id", "line_seq"]))
    won = games.where("home_points <> away_points").select(
        "game_id", (F.col("home_points") > F.col("away_points")).cast("double").alias("won"))
    chance = F.col("h") / (F.col("h") + F.col("a"))
    return (quotes.join(won, "game_id").withColumn("chance", chance)
            .groupBy("provider", F.floor(F.col("chance") * 10).cast("int").alias("chance_band"))
            .agg(F.count("*").alias("n_quotes"), F.avg("chance").alias("mean_chance"),
                 F.avg("won").alias("home_win_share"), F.avg(F.col("h") + F.col("a") - 1).alias("mean_hold")))


def season_sums(rows: DataFrame, predictors=PREDICTORS, target: str = "margin") -> DataFrame:
    """What a least-squares fit needs of each season, as sums that add up over
    seasons.  Products count where both predictors are present."""
    x, y = [F.col(p) for p in predictors], F.col(target).cast("double")
    aggs = [F.count("*").alias("n"), F.sum(y).alias("y")]
    for i, a in enumerate(x):
        aggs += [F.sum(a * y).alias(f"xy{i}"), F.sum(F.when(a.isNotNull(), y)).alias(f"y{i}")]
        for j, b in enumerate(x):
            aggs.append(F.sum(F.when(b.isNotNull(), a)).alias(f"x{i}_{j}"))
            if j >= i:
                aggs += [F.count(a * b).alias(f"n{i}_{j}"), F.sum(a * b).alias(f"xx{i}_{j}")]
    return rows.groupBy("season").agg(*aggs)


def solve_sums(sums: dict[str, float], size: int) -> tuple[float, np.ndarray, np.ndarray]:
    """(intercept, means, slopes) of the least-squares fit from added-up sums.

    A missing predictor stands at its mean, which adds nothing to the centred
    products.  Of several equally good fits the one with the smallest scaled
    slopes is taken.
    """
    both = lambda name, i, j: sums[f"{name}{min(i, j)}_{max(i, j)}"]
    means = np.array([sums[f"x{i}_{i}"] / both("n", i, i) if both("n", i, i) else 0.0 for i in range(size)])
    gram = np.array([[both("xx", i, j) - means[i] * sums[f"x{j}_{i}"] - means[j] * sums[f"x{i}_{j}"]
                      + means[i] * means[j] * both("n", i, j) for j in range(size)] for i in range(size)])
    side = np.array([sums[f"xy{i}"] - means[i] * sums[f"y{i}"] for i in range(size)])
    # A predictor that hardly varies against its size is constant but for rounding.
    spread = np.diag(gram)
    moves = spread > 1e-12 * np.array([both("xx", i, i) for i in range(size)])
    scale = np.where(moves, np.sqrt(np.where(moves, spread, 1)), np.inf)
    slopes = np.linalg.lstsq(gram / np.outer(scale, scale), side / scale, rcond=1e-10)[0] / scale
    return sums["y"] / sums["n"], means, slopes


def fit_earlier_seasons(rows: DataFrame, predictors=PREDICTORS,
                        least: int = LEAST_TRAINING_ROWS) -> DataFrame:
    """One model per season, fitted on all seasons before it: ``season``,
    ``n_train``, ``intercept``, ``means`` and ``slopes``.

    One row of sums per season reaches the driver; no season is read again.
    """
    found = sorted(season_sums(rows, predictors).collect(), key=lambda r: r.season)
    total: dict[str, float] = {}
    models = []
    for r in found:
        if total.get("n", 0) >= least:
            intercept, means, slopes = solve_sums(total, len(predictors))
            models.append((r.season, int(total["n"]), float(intercept), means.tolist(), slopes.tolist()))
        total = {k: total.get(k, 0) + (v or 0) for k, v in r.asDict().items() if k != "season"}
    return rows.sparkSession.createDataFrame(
        models, "season int, n_train bigint, intercept double, means array<double>, slopes array<double>")


def margin_backtest(rows: DataFrame, predictors=PREDICTORS, least: int = LEAST_TRAINING_ROWS) -> DataFrame:
    """Predict every game from earlier seasons and settle the bet that follows.

    ``rows`` hold ``game_id``, ``season``, the predictors, ``spread`` and
    ``margin`` (never null).  The home side is picked when the predicted margin
    beats the spread, the away side when it falls short.
    """
    models = F.broadcast(fit_earlier_seasons(rows, predictors, least))      # a row per season
    predicted = F.col("intercept")
    for i, p in enumerate(predictors):
        predicted = predicted + F.coalesce(F.col(p) - F.get("means", F.lit(i)), F.lit(0.0)) * F.get("slopes", F.lit(i))
    edge, ahead = F.col("edge"), F.col("margin") + F.col("spread")
    pick = F.when(edge > 0, "home").when(edge < 0, "away")
    bet = F.when(F.col("pick").isNull(), None).when(ahead == 0, "Push").when(
        (ahead > 0) == (F.col("pick") == "home"), "Win").otherwise("Lose")
    return (rows.join(models, "season").withColumn("predicted_margin", predicted)
            .withColumn("edge", F.col("predicted_margin") + F.col("spread"))
            .withColumn("pick", pick).withColumn("bet", bet))
