"""Result tables kept current by a streaming query.

A stream runs in update mode: each micro-batch writes only the result rows
it changed, as a change set named after the batch id.  A replayed batch
(after a restart from the checkpoint) rewrites the same change set with the
same rows.  The current table is, per key, the row of the newest finished
change set, one ``max_by`` aggregation at read time; per-batch writes thus
stay proportional to what the batch changed, not to the whole result.
Every ``compact_every`` batches the current table is also written as a
snapshot, and readers start from the newest snapshot plus the change sets
after it, so reading does not slow down as the stream ages.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform.session import work_dir

_CHANGES = "b"
_SNAPSHOT = "c"
COMPACT_EVERY = 50


def stream_root(spark: SparkSession, name: str, source: str, version: int = 1) -> str:
    """Folder of a stream's checkpoint and result table.

    It is keyed by the source path, so different inputs never share a
    checkpoint, and by the version of the stream's state layout, so a
    changed aggregation never restarts from an incompatible checkpoint.
    """
    tag = hashlib.sha1(f"{name}|{version}|{source}".encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{name}-v{version}-{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _finished(spark: SparkSession, table: str, prefix: str) -> list[tuple[int, str]]:
    """(batch id, folder) of finished folders with a prefix, oldest first."""
    p, fs = _fs(spark, table)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if (st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit()
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            done.append((int(name[len(prefix):]), f"{table}/{name}"))
    return sorted(done)


def write_changes(batch: DataFrame, table: str, batch_id: int) -> None:
    (batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{table}/{_CHANGES}{batch_id:012d}"))


def _current_with_batch(spark: SparkSession, table: str, schema, keys,
                        upto: int | None = None) -> DataFrame | None:
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    snaps = [(b, p) for b, p in _finished(spark, table, _SNAPSHOT)
             if upto is None or b <= upto]
    base = snaps[-1][0] if snaps else -1
    paths = [p for b, p in _finished(spark, table, _CHANGES)
             if b > base and (upto is None or b <= upto)]
    if snaps:
        paths = [snaps[-1][1]] + paths
    if not paths:
        return None
    names = [f.name for f in schema.fields]
    values = [n for n in names if n not in keys]
    latest = spark.read.schema(full).parquet(*paths).groupBy(*keys).agg(
        F.max_by(F.struct(*values, "_batch"), "_batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{n}").alias(n) for n in values + ["_batch"]])


def read_current(spark: SparkSession, table: str, schema, keys) -> DataFrame:
    """The current result: the newest change of every key."""
    current = _current_with_batch(spark, table, schema, keys)
    if current is None:
        return spark.createDataFrame([], schema)
    return current.select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, table: str, schema, keys, batch_id: int) -> None:
    """Write the table as of ``batch_id`` as a snapshot folder."""
    current = _current_with_batch(spark, table, schema, keys, upto=batch_id)
    if current is not None:
        current.write.mode("overwrite").parquet(f"{table}/{_SNAPSHOT}{batch_id:012d}")


def run_to_end(spark: SparkSession, stream: DataFrame, table: str,
               checkpoint: str, keys, compact_every: int = COMPACT_EVERY) -> None:
    """Process all available input in micro-batches, then stop."""
    schema = stream.schema

    def each(df: DataFrame, batch_id: int) -> None:
        write_changes(df, table, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact(spark, table, schema, keys, batch_id)

    query = (stream.writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(each)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
