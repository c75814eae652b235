"""Scans of the landed feeds (one Parquet dataset per feed).

``read_feed`` checks the stored schema against the declared one and then
reads with the declared schema, so column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridform.sources.schemas import FEEDS


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or stores it with another type."""


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType,
                 name: str) -> None:
    """Raise when a declared column is missing or has another type."""
    stored = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    wrong = [
        f"{f.name} is {stored[f.name].simpleString()}, "
        f"expected {f.dataType.simpleString()}"
        for f in declared.fields
        if stored[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: {'; '.join(wrong)}")


_CHECKED: set[tuple] = set()


def _stamp(spark: SparkSession, path: str) -> tuple[bool, tuple]:
    """Whether a feed is a folder, and what changes when a file lands anywhere
    in it: bytes, files and folders below, and the modification time."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st, held = fs.getFileStatus(p), fs.getContentSummary(p)
    return st.isDirectory(), (path, held.getLength(), held.getFileCount(),
                              held.getDirectoryCount(), st.getModificationTime())


def _stored_columns(path: str) -> set[str] | None:
    """Columns in a Parquet file's footer and its ``name=value`` folders; None
    for a store that only Spark's own readers can open."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs
    folders = {part.split("=")[0] for part in path.split("/")[:-1] if "=" in part}
    try:
        store, inner = ((fs.LocalFileSystem(), "/" + path[5:].lstrip("/")) if path.startswith("file:")
                        else fs.FileSystem.from_uri(path))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None
    with store.open_input_file(inner) as f:
        return folders | set(pq.read_schema(f).names)


def files_without_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """(path, missing) for the files of a folder that lack declared columns.

    Tasks read the footers; no file's rows are read.
    """
    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(p, _stored_columns(p)) for p in batch["path"]]
            yield pd.DataFrame(
                [(p, ", ".join(c for c in columns if c not in have)) for p, have in found
                 if have is not None and not have.issuperset(columns)],
                columns=["path", "missing"])

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path").mapInPandas(lacking, "path string, missing string"))


def check_feed(spark: SparkSession, path: str, declared: T.StructType, name: str,
               folder: bool) -> None:
    """Raise when any file of a feed lacks a declared column or stores it with
    another type."""
    if not folder:
        return check_schema(spark.read.parquet(path).schema, declared, name)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (Py4JJavaError, PySparkException) as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
        raise SchemaMismatch(f"{name}: files store a column with different types") from e
    check_schema(merged, declared, name)
    for r in files_without_columns(spark, path, declared.names).take(1):
        raise SchemaMismatch(f"{name}: missing columns [{r.missing}] in {r.path}")


def read_feed(spark: SparkSession, data_dir: str, name: str,
              schema: T.StructType | None = None) -> DataFrame:
    """Read one feed with its declared schema, failing on a mismatch in any file.

    Reading stored schemas costs small Spark jobs, so a feed that passed the
    check is not checked again until a file of it changes.
    """
    declared = schema if schema is not None else FEEDS[name]
    path = feed_path(data_dir, name)
    folder, stamp = _stamp(spark, path)
    key = (stamp, declared.json())
    if key not in _CHECKED:
        check_feed(spark, path, declared, name, folder)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "games")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "betting_lines")


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "plays")


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "teams")


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "team_aliases")


def read_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "returning_usage")


def read_talent(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "team_talent")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "rating_pages")


def scan_seasons(df: DataFrame, seasons, column: str = "season") -> DataFrame:
    """Keep the listed seasons; the filter reaches the Parquet scan."""
    from pyspark.sql import functions as F
    return df.where(F.col(column).isin(list(seasons)))
