"""Token files: flat unsigned ids with 64-bit document offsets.

Each task writes one shard of three flat little-endian files: ``ids`` (unsigned
16-bit when the vocabulary fits, else 32-bit), ``offsets`` (unsigned 64-bit,
one more than documents) and ``docs`` (signed 64-bit document ids).  Shards are
ranges of ascending document id.  The manifest lists them with the number of
ids before each shard, a prefix sum over the shards' totals, so a reader finds
any document by memory-mapping two files.
"""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm.storage import create, mapped
from gridform.llm.wordcoder import coder, read_vocabulary

MANIFEST = "shard int, prefix string, width int, docs long, ids long"


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str,
                      end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the shards of ``folder``.

    Returns the manifest, stored in ``folder/manifest``: one row per shard with
    ``base``, the ids before it.  A null text is empty and holds only the end
    id; null document ids are stored as -1; repeated ids keep one entry per
    row.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    text = spark.sparkContext.broadcast(read_vocabulary(vocabulary_file))

    def write(batches):
        code = coder(text.value)
        width = 2 if max(code.size, end_id + 1) <= 1 << 16 else 4
        dtype = f"<u{width}"
        end = np.array([end_id], dtype).tobytes()
        shard = TaskContext.get().partitionId()
        prefix = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}"
        total = n = 0
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = [create(f"{prefix}.{k}") for k in ("ids", "offsets", "docs")]
                out[1].write(np.zeros(1, "<u8").tobytes())
            stops = np.empty(batch.num_rows, "<u8")
            for i, t in enumerate(batch.column(1)):
                ids = np.frombuffer(code.encode(t.as_py() or ""), "<u4")
                out[0].write(ids.astype(dtype).tobytes() + end)
                total += len(ids) + 1
                stops[i] = total
            out[1].write(stops.tobytes())
            out[2].write(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
                         .astype("<i8").tobytes())
            n += batch.num_rows
        if out is not None:
            for f in out:
                f.close()
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "prefix": [prefix],
                 "width": pa.array([width], pa.int32()), "docs": [n], "ids": [total]})

    written = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                           F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write, MANIFEST))
    written.write.parquet(f"{folder}/shards")
    # One row per shard: the driver only adds up the shards' totals.
    rows = (spark.read.schema(MANIFEST).parquet(f"{folder}/shards")
            .orderBy("shard").collect())
    bases = [0, *accumulate(r.ids for r in rows)]
    (spark.createDataFrame([(*r, b) for r, b in zip(rows, bases)],
                           f"{MANIFEST}, base long")
     .write.parquet(f"{folder}/manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{MANIFEST}, base long").parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: id, first id's place in the whole corpus, number of
    ids and the unsigned crc32 of the ids as little-endian 32-bit integers."""

    def read(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                ids = mapped(f"{shard['prefix']}.ids", f"<u{shard['width']}")
                offsets = mapped(f"{shard['prefix']}.offsets", "<u8")
                docs = mapped(f"{shard['prefix']}.docs", "<i8")
                for low in range(0, len(docs), 4096):
                    at = offsets[low:low + 4097].astype(np.int64)
                    crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                           for a, b in zip(at[:-1], at[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(docs[low:low + 4096])),
                         pa.array(at[:-1] + shard["base"]), pa.array(np.diff(at)),
                         pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = read_manifest(spark, folder)
    return (shards.repartition(max(spark.sparkContext.defaultParallelism, 8), "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
