"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents are encoded and cut into pieces where the texts lie; only small piece
rows (no text, no ids) move.  Packing is bulk-synchronous: pieces and gaps are
grouped by size, and in each step the longest waiting size takes its successor,
the smallest gap size that holds it.  Within a size, pieces and gaps are matched
by rank; pieces beyond the last gap go on to the next successor, and the gaps
that received a piece return under their new size.

All sizes lie between 1 and the capacity, so the steps run on counts and on
ranges of sequence numbers, and the resulting plan is bounded by the capacity,
not by the number of documents.  Ranking the pieces and giving each its place
are distributed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gridform.llm.wordcoder import coder, read_vocabulary
from gridform.session import materialize

RANKED_TOGETHER = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut at each ``capacity`` ids.

    A null text is empty and gives one piece with the end id alone.
    """
    text = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_file))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        code = coder(text.value)
        for batch in batches:
            rows = []
            for doc, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = code.encode(t.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")
                       ).mapInArrow(cut, PIECES)


def match_sizes(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Match piece sizes with gap sizes, longest pieces first.

    Returns (length, first rank, pieces, first sequence, offset) rows: pieces of
    that length and rank range go, one each, to consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, opened = [], 0

    def add(size: int, first: int, n: int) -> None:
        if size and size not in gaps:
            gaps[size] = []
            insort(sizes, size)
        if size:
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                fresh = -(-left // (capacity // length))
                add(capacity, opened, fresh)
                opened += fresh
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            taken = min(n, left)
            if taken < n:
                gaps[size].append((first + taken, n - taken))
            if not gaps[size]:
                del gaps[size]
                sizes.pop(at)
            plan.append((length, rank, taken, first, capacity - size))
            add(size - length, first, taken)
            rank += taken
            left -= taken
    return plan


def ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0 (column ``rank``).

    A length with many pieces is split into shares, which are numbered apart
    and shifted by the sizes of the shares before them.
    """
    shares = F.lit([1 + counts.get(n, 0) // RANKED_TOGETHER
                    for n in range(max(counts, default=0) + 1)])
    split = pieces.withColumn("share", F.pmod(
        F.xxhash64("doc_id", "piece", "ids_crc32"),
        F.get(shares, F.col("length").cast("int")).cast("long")))
    sizes = split.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share")
    shifts = sizes.select("length", "share",
                          (F.sum("n").over(before) - F.col("n")).alias("shift"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    return (split.withColumn("row", F.row_number().over(own) - 1)
            .join(shifts, ["length", "share"])
            .withColumn("rank", F.col("row") + F.col("shift"))
            .drop("share", "row", "shift"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and
    ``ids_crc32``; other columns are kept, but for earlier ones of the two new
    names.  Sequences are filled from offset 0 without gaps.  Repeated rows are
    packed once each; an empty table gives an empty result.
    """
    # At most one row per length.
    counts = {r.length: r.n for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = np.array(sorted(match_sizes(counts, capacity)) or np.empty((0, 5)), np.int64)
    keys = plan[:, 0] * (1 << 48) + plan[:, 1]
    given = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    # Other columns travel inside one, where their names cannot clash.
    rows = pieces.select("doc_id", "piece", "length", "ids_crc32",
                         F.struct(*[F.col(f"`{c}`") for c in given]).alias("given"))

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("given"), pa.array(plan[at, 3] + rank - plan[at, 1]), pa.array(plan[at, 4])],
                ["given", "sequence_id", "offset"])

    schema = T.StructType([rows.schema["given"], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked(rows, counts).select("given", "length", "rank").mapInArrow(place, schema).select(
        *[F.col(f"given.`{c}`") for c in given], "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Encode, cut and pack all documents; one row per piece."""
    pieces = materialize(token_pieces(docs, vocabulary_file, capacity, end_id))
    return pack(pieces, capacity)
