"""Dataset sinks: publish a dataset by season, whole or for chosen seasons.

A published dataset is a folder of versions and a list that names, for every
season, the version holding it:

    data/version=<id>/season=<season>/...     rows of one publish
    current/<number>                          season -> version; the highest counts

A publish writes its rows as a new version and then adds a new list.  Readers
follow the list, so they see all of a publish or nothing of it, and one that
stops half-way changes nothing.  Seasons that a publish does not replace keep
their version.  One writer at a time is assumed for a dataset.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.session import output_path


def _by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    """Gather each partition's rows; adaptive execution splits large ones."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *[c for c in ("week",) if c in df.columns])


def _files(spark: SparkSession, path: str):
    """A Hadoop path, its file system, and the names below it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return p, fs, [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number and content of the newest list: partition folder -> version."""
    jvm = spark.sparkContext._jvm
    folder, fs, names = _files(spark, f"{path}/current")
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, {}
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, str(number)))
    try:
        return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, number: int, held: dict[str, str]) -> None:
    """Add a list under the next number; it appears whole, by a rename."""
    jvm = spark.sparkContext._jvm
    folder, fs, _ = _files(spark, f"{path}/current")
    draft = jvm.org.apache.hadoop.fs.Path(folder, f"draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.writeBytes(json.dumps(held))
    stream.close()
    target = jvm.org.apache.hadoop.fs.Path(folder, str(number))
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} was published by someone else meanwhile; run again")


def write_dataset(df: DataFrame, path: str, partition_by: str = "season", replace=None) -> None:
    """Publish ``df`` at ``path``, partitioned by a column.

    It becomes the whole dataset, or with ``replace`` (values of the column) only
    those partitions, of which the ones without rows leave the dataset.  Each
    partition gets few files, sorted by week where the rows have one, so a filter
    on the week skips row groups.
    """
    spark, version = df.sparkSession, f"version={uuid.uuid4().hex}"
    if replace is not None:
        df = df.where(F.col(partition_by).isin(list(replace)))
    _by_partition(df, partition_by).write.partitionBy(partition_by).parquet(f"{path}/data/{version}")
    number, held = _current(spark, path)
    gone = held if replace is None else {f"{partition_by}={value}" for value in replace}
    held = {folder: v for folder, v in held.items() if folder not in gone}
    _, _, written = _files(spark, f"{path}/data/{version}")
    held |= {name: version for name in written if name.startswith(f"{partition_by}=")}
    _switch(spark, path, number + 1, held)


def is_published(spark: SparkSession, path: str) -> bool:
    return _current(spark, path)[0] > 0


def read_dataset(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current rows of a published dataset; filters on the partition column
    skip whole folders."""
    _, held = _current(spark, path)
    if not held:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/data/{version}/{folder}" for folder, version in sorted(held.items())]
    return (spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders)
            .select(*[f.name for f in schema.fields]))


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by: str = "season",
            source: str | None = None, replace=None) -> DataFrame:
    """Write ``df`` as the published dataset ``name``, or only its partitions
    ``replace``, and read the dataset back.

    Reading the written files back cuts the lineage, so later stages start
    from the stored dataset rather than recomputing it.
    """
    path = output_path(spark, name, source)
    write_dataset(df, path, partition_by, replace)
    return read_dataset(spark, path, df.schema)
