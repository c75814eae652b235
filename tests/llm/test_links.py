"""Near-duplicate groups and vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridform.llm import blocks, covertree, minhash, vectordups
from gridform.llm.components import components
from tests.llm import plain


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (41, 40), (5, 4)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in plain.linked({x for p in links for x in p}, links).items()}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def texts():
    """Invented texts: originals with copies that differ in some words."""
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(3000)]
    out: dict[int, str | None] = {}
    for group in range(12):
        original = rng.choice(words, rng.integers(3, 400))
        for copy in range(int(rng.integers(1, 9))):
            own = original.copy()
            for at in rng.integers(0, len(own), int(rng.integers(0, 6))):
                own[at] = rng.choice(words)
            out[group * 100 + copy] = " ".join(own)
    return out | {5001: None, 5002: "", 5003: " \n ", 5004: "one two", 5005: "One  two",
                  5006: "w1 " * 20000, 5007: "w1 " * 19000}


def test_near_duplicates_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(0, texts[0], "x")],
                                 "doc_id long, text string, component string")
    got = {r.id: r for r in minhash.near_duplicates(docs).collect()}
    want = plain.near_documents(texts)
    assert {i: r.component for i, r in got.items()} == want
    assert all(r.kept == (want[i] == i) for i, r in got.items())
    assert minhash.near_duplicates(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("share", [3, 17])
def test_large_buckets_lose_no_link(spark, monkeypatch, share):
    """Invented texts in one bucket: chains, near copies and strangers."""
    monkeypatch.setattr(minhash, "SHARE", share)
    words = [f"w{k}" for k in range(400)]
    texts = {k: " ".join(words[3 * (k % 20):3 * (k % 20) + 100]) + f" end{k}" for k in range(0, 80, 2)}
    texts |= {k: " ".join(words[:100]) + f" end{k}" for k in range(101, 160)}
    texts |= {k: " ".join(words[k:k + 60]) for k in range(200, 330, 25)}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string")
    sets = minhash.shingle_sets(docs, "id", "text")
    members = docs.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("bucket"), "id")
    found = {r.id: r.component for r in components(minhash.bucket_links(members, sets, .8)).collect()}
    assert {i: found.get(i, i) for i in texts} == plain.near_documents(texts)


def test_near_copies_of_a_large_bucket_are_sent_once_more_at_most(spark):
    members = spark.range(5000).select(F.lit(1).alias("bucket"), "id")
    joined = spark.range(4990).select("id", F.lit(0).cast("long").alias("component"))
    assert minhash.open_groups(members.where("id < 4990"), joined).count() == 0
    sent = minhash.open_groups(members, joined).groupBy("id").count()
    assert sent.where("id < 4990").agg(F.max("count"), F.sum("count")).first()[:] == (1, 4990)


def test_copies_of_a_common_text_are_not_joined_by_it(spark, monkeypatch):
    """Texts above, at and below the bound get their group; those without words their own."""
    monkeypatch.setattr(minhash, "COMMON", 4)
    keys = {k: "hot" if k < 12 else "warm" if k < 17 else "cold" if k < 19 else "none" for k in range(20)}
    signed = spark.createDataFrame([(k, t, int(t != "none")) for k, t in keys.items()], "id long, text_key string, size int")
    groups = spark.createDataFrame([("hot", 12, 0), ("warm", 5, 3), ("cold", 2, 17)], "text_key string, n long, component long")
    got = {r.id: r.component for r in minhash.with_groups(signed, groups, 20).collect()}
    assert got == {k: {"hot": 0, "warm": 3, "cold": 17, "none": k}[t] for k, t in keys.items()}


def test_near_duplicates_when_one_repeats_a_passage(spark):
    """Invented pairs, just similar enough; the first text repeats a fifth of its words."""
    texts = {}
    for k in range(0, 60, 2):
        words = [f"w{k}x{i}" for i in range(200)]
        texts[k] = " ".join(words[:40] * 100 + words[40:])
        texts[k + 1] = " ".join(words[:181] + [f"other{k}x{i}" for i in range(19)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = {i: i - i % 2 for i in texts}
    assert plain.near_documents(texts) == want
    assert {r.id: r.component for r in minhash.near_duplicates(docs).collect()} == want
    weighted = {r.id: r.component for r in minhash.near_duplicates(docs, weighted=True).collect()}
    assert all(weighted[i] in (i, want[i]) for i in texts)


def test_registers_estimate_probability_jaccard():
    rng = np.random.default_rng(6)
    h = rng.integers(1, 1 << 62, 900).astype(np.uint64)
    w = rng.integers(1, 4, 900).astype(float)
    a, b = np.arange(0, 700), np.arange(200, 900)
    wa, wb = w, w[::-1]
    signed = minhash.registers(np.concatenate([h[a], h[b]]), np.repeat([0, 1], 700),
                               np.concatenate([wa[a], wb[b]]), 2, size=4000)
    x, y = np.zeros(900), np.zeros(900)
    x[a], y[b] = wa[a], wb[b]
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(200, 700))
    assert abs((signed[0] == signed[1]).mean() - exact) < .04


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * rng.uniform(0, .6, (100, 1))
    x[200:210] = x[0]
    rows: dict[int, list | None] = {i: v.tolist() for i, v in enumerate(x)}
    return rows | {400: None, 401: [0.0] * 16, 402: [float("nan")] * 16, 403: [None] * 16,
                   404: [float("inf")] + [1.0] * 15, 405: [], 406: [2 * v for v in rows[0]]}


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + [(3, vectors[3], "x")],
                                 "vec_id long, embedding array<double>, block string")


@pytest.mark.parametrize("rows", [1000, 60])
def test_near_vectors_match_all_pairs(spark, vectors, rows):
    found = vectordups.near_duplicate_vectors(frame(spark, vectors), block_rows=rows).collect()
    assert {r.id: (r.n_links, r.component) for r in found} == plain.near_vectors(vectors)
    assert len(found) == len(vectors) and all(r.kept == (r.id == r.component) for r in found)


def test_vectors_of_nothing(spark, vectors):
    none = frame(spark, vectors).where("vec_id < 0")
    assert vectordups.near_duplicate_vectors(none).count() == 0
    assert covertree.top_k(none, F.col("vec_id") % 20 == 0).count() == 0


def test_threshold_keeps_links_and_drops_strangers():
    half, enough = vectordups.calibrate(.9)
    rng = np.random.default_rng(1)
    near = rng.normal(scale=np.sqrt(.2), size=(20000, vectordups.LINES))
    far = rng.normal(scale=np.sqrt(2), size=(20000, vectordups.LINES))
    assert ((np.abs(near) <= half).sum(1) >= enough).all()
    assert ((np.abs(far) <= half).sum(1) >= enough).mean() < .01


@pytest.mark.parametrize("rows", [(16384, 4096), (50, 7)])
def test_top_k_matches_all_pairs(spark, vectors, monkeypatch, rows):
    monkeypatch.setattr(covertree, "DATA_ROWS", rows[0])
    monkeypatch.setattr(covertree, "QUERY_ROWS", rows[1])
    whole = {i: None if v is None else [x if x is None or not np.isfinite(x) else float(np.floor(64 * x)) for x in v]
             for i, v in vectors.items()}
    got = covertree.top_k(frame(spark, whole), F.col("vec_id") % 20 == 0, k=20).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain.best_products(vectors, 20))


def test_dual_tree_leaves_out_far_nodes():
    """Well-separated clusters: most pairs are never scored."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 4)) * 400
    x = np.round(np.repeat(centres, 400, axis=0) + rng.normal(size=(8000, 4)))
    ids, scored = np.arange(8000), []
    search = covertree.Search(x[::20], ids[::20], x, ids, 5)
    compare = search._compare
    search._compare = lambda a, b: (scored.append(len(a) * len(b)), compare(a, b))
    search.run()
    scores = x[::20] @ x.T
    scores[np.arange(400), ids[::20]] = -np.inf
    best = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :5]
    assert (search.found == best).all()
    assert sum(scored) < .6 * scores.size


@pytest.fixture(scope="module")
def clustered(spark):
    """Invented vectors in 30 tight groups far from each other."""
    rng = np.random.default_rng(12)
    centres = np.round(rng.normal(size=(30, 12)) * 400)
    x = np.repeat(centres, 40, axis=0) + rng.integers(-3, 4, (1200, 12))
    return x, spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")


def chosen(monkeypatch, module):
    counts, choose = [], blocks.choose_pairs

    def counting(left, right, keep):
        pairs = choose(left, right, keep)
        counts.append((pairs.count(), left.count() * right.count()))
        return pairs

    monkeypatch.setattr(module, "choose_pairs", counting)
    return counts


def test_far_groups_of_vectors_never_meet(monkeypatch, clustered):
    x, frame = clustered
    counts = chosen(monkeypatch, vectordups)
    found = {r.id: (r.n_links, r.component) for r in vectordups.near_duplicate_vectors(frame, block_rows=20).collect()}
    assert found == plain.near_vectors(dict(enumerate(x.tolist())))
    (met, all_pairs), = counts
    assert met < .2 * all_pairs


def test_far_groups_are_not_searched(spark, monkeypatch):
    """Five tight groups, small enough blocks for each to have its own."""
    rng = np.random.default_rng(12)
    x = np.repeat(np.round(rng.normal(size=(5, 12)) * 400), 160, axis=0) + rng.integers(-3, 4, (800, 12))
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    monkeypatch.setattr(covertree, "DATA_ROWS", 40)
    monkeypatch.setattr(covertree, "QUERY_ROWS", 2)
    counts = chosen(monkeypatch, covertree)
    got = covertree.top_k(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    vectors = {i: (v / 64).tolist() for i, v in enumerate(x)}
    assert sorted(tuple(r) for r in got) == sorted(plain.best_products(vectors, 5))
    assert sum(met for met, _ in counts) < .4 * counts[0][1]
