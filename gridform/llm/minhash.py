"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is a set of five-word shingles.  Every shingle starts a Poisson
process whose rate is its weight; arrivals fall into random registers, and each
register keeps the shingle that arrived first.  Two documents agree in a
register with the probability Jaccard similarity of their weighted sets, which
is the Jaccard similarity when all weights are the same, as they are by default.
A process stops once its next arrival is later than every register's first, so
long documents cost little more than one arrival per shingle.

Registers are banded into buckets.  The members of a bucket are verified by the
exact Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.components import components, join_rows
from gridform.session import materialize

SHINGLE = 5
BANDS, ROWS = 26, 5
SHARE = 256             # documents of a large bucket that are dealt together
COLUMNS = 16_384        # shared shingles in one matrix product
COMMON = 1000           # texts with more than this part of all documents are looked up apart
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words, split at white space."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and their document numbers for flat word hashes.

    A document of fewer than five words has one shingle of all its words; one
    without words has none.
    """
    sizes = np.diff(stops)
    padded = np.maximum(sizes, np.where(sizes > 0, SHINGLE, 0))
    ends = np.concatenate([[0], np.cumsum(padded)])
    flat = np.zeros(ends[-1], np.uint64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    flat[np.arange(len(doc)) - stops[doc] + stops[0] + ends[doc]] = words
    if len(flat) < SHINGLE:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(flat) - SHINGLE + 1
    h = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        h = _mix(h + _STEP) + flat[k:k + n]
    owner = np.repeat(np.arange(len(sizes)), padded)
    inside = owner[:n] == owner[SHINGLE - 1:]
    return _mix(h[inside]), owner[:n][inside]


def weighted_sets(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with documents and weights, 1 + ln(occurrences)."""
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(h)))
    return h[first], doc[first], 1 + np.log(times)


def registers(h: np.ndarray, doc: np.ndarray, weight: np.ndarray, docs: int,
              size: int = BANDS * ROWS) -> np.ndarray:
    """First shingle to arrive in each register, (documents, registers)."""
    first = np.full(docs * size, np.inf)
    kept = np.zeros(docs * size, np.uint64)
    time = np.zeros(len(h))
    seed = h
    while len(h):
        seed = seed + _STEP
        draw = _mix(seed)
        time = time - np.log(((draw >> np.uint64(11)) + .5) / 2.0 ** 53) / weight
        place = doc * size + (_mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        kept[place[won]] = h[won]
        alive = time < first.reshape(docs, size).max(axis=1)[doc]
        h, doc, weight, time, seed = h[alive], doc[alive], weight[alive], time[alive], seed[alive]
    return kept.reshape(docs, size)


def signatures(docs: DataFrame, id_col: str, text_col: str, weighted: bool = False) -> DataFrame:
    """Per document: ``id``, a 128-bit key of its words, number of distinct
    shingles and band keys (none for a document without words).

    With ``weighted``, shingles that a document repeats weigh more in its bands.
    """

    def sign(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                lists = part.column(2)
                stops = lists.offsets.to_numpy().astype(np.int64)
                words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                h, doc, weight = weighted_sets(*shingles(words, stops))
                n = part.num_rows
                sizes = np.bincount(doc, minlength=n)
                bands = registers(h, doc, weight if weighted else np.ones(len(h)), n).reshape(n, BANDS, ROWS)
                key = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for k in range(ROWS):
                    key = _mix(key + _STEP) + bands[:, :, k]
                flat = key[sizes > 0].view(np.int64).ravel()
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    ["id", "text_key", "size", "bands"])

    words = word_hashes(F.col(text_col))
    return (docs.select(F.col(id_col).cast("long").alias("id"), words.alias("words"))
            .select("id", F.sha2(F.to_binary(F.concat_ws(",", F.transform(
                "words", lambda w: w.cast("string"))), F.lit("utf-8")), 256).alias("text_key"), "words")
            .mapInArrow(sign, "id long, text_key string, size int, bands array<long>"))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, shingles) with each document's distinct shingles as 32-bit hashes."""

    def collect(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                stops = part.column(1).offsets.to_numpy().astype(np.int64)
                words = part.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                h, doc, _ = weighted_sets(*shingles(words, stops))
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=part.num_rows))])
                short = (h >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                              pa.array(short))],
                    ["id", "shingles"])

    return (docs.select(F.col(id_col).cast("long").alias("id"),
                        word_hashes(F.col(text_col)).alias("words"))
            .mapInArrow(collect, "id long, shingles array<int>"))


def _group_links(numbers: np.ndarray, sets: pa.ListArray, least: float) -> list[tuple[int, int]]:
    """Links among a few hundred sets, as each linked id with the smallest id
    that the links join it with.

    Common elements of all pairs come from one matrix product over the
    elements that at least two sets share.
    """
    stops = sets.offsets.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(numbers)), np.diff(stops))
    _, column, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    place = np.cumsum(seen > 1) - 1
    use = seen[column] > 1
    row, column = row[use], place[column[use]]
    common = np.zeros((len(numbers),) * 2, np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        matrix = np.zeros((len(numbers), COLUMNS if len(seen) > COLUMNS else len(seen)), np.float32)
        matrix[row[part], column[part] - low] = 1
        common += matrix @ matrix.T
    size = np.diff(stops)
    i, j = np.nonzero(np.triu(common >= least * (size[:, None] + size - common), 1))
    root = np.arange(len(numbers))
    join_rows(root, i, j)
    return [(int(numbers[k]), int(numbers[root[k]])) for k in np.flatnonzero(root != np.arange(len(root)))]


def _deal(size: Column) -> Column:
    """Share of a document among as many as ``size`` documents need."""
    return F.pmod(F.xxhash64("id"), F.ceil(size / SHARE)).cast("int")


def bucket_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join what is linked within the buckets of (bucket, id) rows.

    Buckets with the same members are compared once, in two rounds.  First a
    large bucket is dealt into shares, which are compared within themselves and
    with the bucket's first document; that joins a large group of near copies,
    and sends each set once.  Then only the documents that are not yet joined with
    most of their bucket meet the others.  Every group has a bounded size, so no
    task holds a whole bucket, and no pair of documents becomes a row.
    """
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("id").alias("low"),
        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("key")).where("n > 1")
    once = materialize(sizes.groupBy("n", "low", "key").agg(F.min("bucket").alias("bucket")).drop("key"))
    first = members.join(once, "bucket").select("id", F.explode(
        F.when((F.col("id") == F.col("low")) & (F.col("n") > SHARE), F.sequence(F.lit(0), F.ceil(F.col("n") / SHARE).cast("int") - 1))
        .otherwise(F.array(_deal(F.col("n"))))).alias("share"), "bucket")
    links = materialize(group_links(first.select("id", F.xxhash64("bucket", "share").alias("group")), sets, least))
    large = once.where(F.col("n") > SHARE).select("bucket")
    if large.isEmpty():
        return links
    joined = materialize(components(links))
    rest = group_links(open_groups(members.join(large, "bucket"), joined), sets, least)
    return joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(rest)


def open_groups(members: DataFrame, joined: DataFrame) -> DataFrame:
    """(id, group) rows in which every two documents of a bucket meet that are in
    different components, except that most documents of a bucket, those of its
    largest component, do not meet each other."""
    found = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = found.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    most = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")).where(
        F.col("n") > F.col("most.n"))
    dealt = found.join(most, "bucket").withColumn("inner", F.col("component") == F.col("most.component"))
    inner_n, other_n = F.col("most.n"), F.col("n") - F.col("most.n")
    own = F.when(F.col("inner"), _deal(inner_n)).otherwise(_deal(other_n))
    each = lambda size, group: F.transform(F.sequence(F.lit(0), F.ceil(size / SHARE).cast("int") - 1), group)
    with_inner = each(inner_n, lambda k: F.xxhash64("bucket", F.lit("inner"), k, own))
    with_other = each(other_n, lambda k: F.xxhash64("bucket", F.lit("other"), F.least(own, k), F.greatest(own, k)))
    return dealt.select("id", F.explode(
        F.when(F.col("inner"), each(other_n, lambda k: F.xxhash64("bucket", F.lit("inner"), own, k)))
        .otherwise(F.concat(with_inner, with_other))).alias("group"))


def group_links(dealt: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join what is linked within each group of (id, group) rows."""
    def link(batches):
        held, group = [], None

        def close():
            part = pa.Table.from_batches(held).combine_chunks().sort_by("id").to_batches()[0]
            return _group_links(part.column("id").to_numpy(), part.column("shingles"), least)

        for batch in batches:
            groups = batch.column("group").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
            links = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    if held and groups[a] != group:
                        links += close()
                        held = []
                    group = groups[a]
                    held.append(batch.slice(a, b - a))
            yield _pairs(links)
        if held:
            yield _pairs(close())

    return (dealt.join(sets, "id").select("group", "id", "shingles")
            .repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long"))


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def with_groups(signed: DataFrame, groups: DataFrame, rows: int) -> DataFrame:
    """(id, component) of (id, text_key, size) rows, from one row per text with
    the number ``n`` of its copies among ``rows`` documents.

    Fewer than COMMON texts have more than a COMMON-th of all copies; those are
    broadcast.  Documents found there, or without words, go through the join of the
    others by their own id, so no text's copies gather in one task.
    """
    common = groups.where(F.col("n") * COMMON > rows).select("text_key", F.col("component").alias("known"))
    known = F.when(F.col("size") > 0, F.col("known")).otherwise(F.col("id"))
    dealt = signed.join(F.broadcast(common), "text_key", "left").withColumn("known", known).withColumn(
        "text_key", F.when(F.col("known").isNull(), F.col("text_key")).otherwise(F.col("id").cast("string")))
    return dealt.join(groups.select("text_key", "component"), "text_key", "left").select(
        "id", F.coalesce("known", "component").alias("component"))


def near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", weighted: bool = False) -> DataFrame:
    """(id, component, kept) for every document.

    Documents are linked when the Jaccard similarity of their five-word shingle
    sets is ``least`` or more; ``component`` is the smallest id that links reach
    and ``kept`` marks the document that bears it.  Texts with the same words
    are one class from the start, so a large group of copies costs one row per
    copy.  Texts that are null or without words link with nothing.  Repeated ids
    are one document.

    With ``weighted``, only documents that also repeat their shingles about
    equally often are sure to be compared: a passage repeated in one of two
    documents makes a link between them less likely.
    """
    signed = materialize(signatures(docs, id_col, text_col, weighted))
    classes = materialize(signed.where("size > 0").groupBy("text_key").agg(
        F.min("id").alias("first"), F.count("*").alias("n")))
    heads = (signed.join(classes.select(F.col("first").alias("id"), "text_key"), ["id", "text_key"], "left_semi")
             .dropDuplicates(["id"]).select("id", F.explode("bands").alias("bucket")))
    shared = heads.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(heads.join(shared, "bucket"))
    wanted = members.select(F.col("id").alias("_id")).distinct()
    own = (docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
           .join(wanted, "_id", "left_semi"))
    sets = materialize(shingle_sets(own, "_id", "_text").dropDuplicates(["id"]))
    found = components(bucket_links(members, sets, least))
    groups = classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "text_key", "n", F.coalesce("component", "first").alias("component"))
    return with_groups(signed.select("id", "text_key", "size").dropDuplicates(["id"]), groups, signed.count()
                       ).withColumn("kept", F.col("id") == F.col("component"))
