"""Feeds of several files: every file must hold the declared columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridform.sources.sinks import read_dataset, write_dataset
from gridform.sources.tables import SchemaMismatch, read_feed, read_games


def test_a_file_without_a_declared_column_is_rejected(spark, sf001, tmp_path):
    games = read_games(spark, sf001)
    path = f"{tmp_path}/games.parquet"
    games.where("season < 2018").write.partitionBy("season").parquet(path)
    assert read_games(spark, str(tmp_path)).where("home_points is null and completed").count() == \
        games.where("season < 2018 and home_points is null and completed").count()
    # A later file lands in a season's folder.
    games.where("season = 2019").drop("season", "home_points").write.parquet(f"{path}/season=2019")
    with pytest.raises(SchemaMismatch, match="home_points"):
        read_games(spark, str(tmp_path))


def test_a_file_with_another_type_is_rejected(spark, sf001, tmp_path):
    path = f"{tmp_path}/games.parquet"
    games = read_games(spark, sf001).limit(20)
    games.write.parquet(path)
    read_feed(spark, str(tmp_path), "games")
    games.withColumn("week", F.col("week").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="types"):
        read_feed(spark, str(tmp_path), "games")


def test_datasets_have_few_files_in_week_order(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 16).select(
        (F.col("id") % 3).alias("season"), (F.col("id") * 7 % 15).alias("week"), "id")
    write_dataset(rows, f"{tmp_path}/d")
    for season in range(3):
        files = list((tmp_path / "d" / "data").glob(f"*/season={season}/*.parquet"))
        assert len(files) == 1
        weeks = [r.week for r in spark.read.parquet(str(files[0])).collect()]
        assert weeks == sorted(weeks)
    assert read_dataset(spark, f"{tmp_path}/d", rows.schema).count() == 4000
