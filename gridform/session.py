"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gridform") -> SparkSession:
    """Session with UTC time, AQE and no web UI, as the pipelines expect."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and published tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only a local-mode session without that setting gets
    a fresh folder of its own, which is then registered on the session.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="gridform-")
        spark.sparkContext.setCheckpointDir(
            os.path.join(_LOCAL_WORK[key], "rdd"))
    return _LOCAL_WORK[key]


def source_tag(source: str) -> str:
    """Short stable tag of an input location."""
    import hashlib
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Where a published dataset lives under the shared folder.

    With ``source`` (the feed folder it is built from) each input gets its
    own copy, so refreshing one season never mixes two inputs.
    """
    suffix = f"-{source_tag(source)}" if source else ""
    return f"{work_dir(spark)}/published/{name}{suffix}"


# Stage tables of the innermost ``staged`` block; every thread has its own.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where an intermediate feeds several branches of a plan, so that it
    is computed once (Spark does not always reuse the shuffle of identical
    subplans), and where a lost executor should not force the upstream play
    aggregations to be recomputed.  The columnar copy also lets each branch
    read only the columns it needs.  With ``keep`` the table outlives a
    ``staged`` block around it.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stage/{uuid.uuid4().hex}"
    own = _STAGED.get()
    if own is not None and not keep:
        own.append(path)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession):
    """Remove the stage tables written inside the block when it ends.

    For blocks whose result no longer reads them, such as a publish that
    returns the stored dataset.  A block sees only its own thread's tables,
    so queries that run side by side keep theirs.
    """
    own: list[str] = []
    token = _STAGED.set(own)
    try:
        yield
    finally:
        _STAGED.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in own:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
