"""Source mixes, spelling variants and whitened vectors against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridform.llm import charpoly, mixing, queries, spellings, whitening

ROWS = [(k, "word " * (k % 40), f"s{k % 4}") for k in range(400)] + [
    (500, None, None), (501, "", "s1"), (502, " \t one\ntwo  three ", None), (503, "a b " * 5000, "big"), (503, "a", "big")]


def made_docs(spark, rows=ROWS):
    return spark.createDataFrame([(*r, 0, 1) for r in rows],
                                 "doc_id long, text string, source string, number int, part int")


def test_shares_stop_at_the_limit():
    assert mixing.share_out(100, [10, 10, 80], [1, 1, 2]) == [25, 25, 50]
    assert mixing.share_out(100, [5, 10, 85], [1, 1, 2]) == [15, pytest.approx(85 / 3), pytest.approx(170 / 3)]
    assert mixing.share_out(100, [5, 5], [1, 1]) == [15, 15]
    assert mixing.share_out(0, [0], [1]) == [0] and mixing.share_out(0, [], []) == []


def test_mix_meets_every_target(spark):
    docs = made_docs(spark)
    mixed = mixing.mix(docs, mixing.weights_in_turn, mixing.word_count(F.col("text"))).collect()
    assert Counter(r.id for r in mixed) == Counter(r[0] for r in ROWS)
    sizes = {i: len((t or "").split()) for i, t, _ in ROWS if i != 503}
    total = sum(sizes.values()) + 10_001
    assert all(r["size"] == sizes[r.id] for r in mixed if r.id != 503)
    sources = ["big", "s0", "s1", "s2", "s3", None]
    size = {s: sum(r["size"] for r in mixed if r.source == s) for s in sources}
    want = dict(zip(sources, mixing.share_out(total, list(size.values()), [1, 2, 3, 1, 2, 3])))
    for s in sources:
        own = [r for r in mixed if r.source == s]
        assert {(r.source_size, r.target) for r in own} == {(size[s], float(want[s]))}
        assert sum(r.taken for r in own) == round(want[s])
        assert sum(r.part > 0 for r in own) <= 1
    assert all(r.taken == r.times * r["size"] + r.part <= 3 * r["size"] for r in mixed)
    again = mixing.mix(docs.repartition(7), mixing.weights_in_turn, mixing.word_count(F.col("text")))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed))


def test_mixed_documents_are_whole_up_to_the_cut(spark):
    docs = made_docs(spark, ROWS[:-1])
    mixed = mixing.mix(docs, lambda sources: [1 + (s == "s2") for s in sources], mixing.word_count(F.col("text")))
    plan = {r.id: r for r in mixed.collect()}
    drawn = mixing.mixed_documents(docs, mixed)
    assert drawn.columns == docs.columns
    texts: dict[int, list] = {}
    for r in drawn.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    for i, text, _ in ROWS[:-1]:
        p, found = plan[i], texts.get(i, [])
        assert len(found) == p.times + (p.part > 0) and found.count(text) >= p.times
        assert sum(len((t or "").split()) for t in found) == p.taken
        assert all(t is None or text.startswith(t) for t in found)


def test_an_empty_corpus_gives_an_empty_mix(spark):
    assert mixing.mix(made_docs(spark, []), mixing.weights_in_turn, F.lit(1)).count() == 0


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    mates = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(m, key=lambda x: (-counts[x], x), default=None) for w, m in mates.items()}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(mates[w]), counts.get(form[w]))
    return out


def test_variants_match_a_comparison_of_all_words(spark):
    """Invented words of three letters, and chains of ever rarer variants."""
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("abé"), rng.integers(4, 8))): int(10 ** rng.uniform(0, 4)) for _ in range(400)}
    counts |= {"receive": 90_000, "recieve": 4, "recéive": 9_000, "recéivez": 900, "recéiveze": 90, "𝒳receive": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spellings.spelling_variants(words).collect()}
    assert got == plain_variants(counts, spellings.RATIO)
    assert got["recéiveze"][1] == "receive"
    assert spellings.spelling_variants(words.where("false")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Éclairs éclairs ECLAIRS, shorter; abcdefg1hijklmn"), (2, None), (3, ""), (4, "Shorter " * 3000)],
        "word long, text string")
    counts = {r.word: r.n for r in spellings.count_words(spellings.letter_runs(docs)).collect()}
    assert counts == {"shorter": 3001}
    found = [r.word for r in spellings.letter_runs(docs.where("word = 1")).collect()]
    assert found == ["Éclairs", "éclairs", "eclairs", "shorter", "abcdefg", "hijklmn"]


def test_characteristic_polynomial_is_exact():
    matrix = [[4, 1, 0, 0], [1, 4, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]]      # roots 5, 5, 3, 0
    primes = charpoly.primes_below(charpoly.prime_limit(4), charpoly.coefficient_bits(matrix))
    poly = charpoly.join_residues(primes, [charpoly.residues(matrix, p) for p in primes])
    assert poly == [0, -75, 55, -13, 1]
    assert [charpoly.roots_above(poly, t) for t in (-1, 0, 2, 3, 4, 5)] == [4, 3, 3, 2, 2, 0]
    assert charpoly.largest_roots(poly, 3, 13, 20) == [5 << 20, 5 << 20, 3 << 20]


def whitened(spark, vectors, **options):
    rows = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors)], "id long, x array<long>, n int")
    return whitening.whiten(rows, **options).collect()


def test_whitened_vectors_match_a_dense_solve(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 6)) * [90, 50, 30, 9, 4, 1]).astype(int) + 10 ** 6
    x[:, 5] = x[:, 0] - x[:, 1]                       # one direction without variance
    got = whitened(spark, [*x.tolist(), None, [1, None, 2, 3, 4, 5], [1, 2], []], components=4)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    own = np.zeros((300, 4))
    for r in got:
        own[r.id, r.component - 1] = r.whitened
        assert r.n == 300 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        assert int(r.deviation) == int(((300 * x[r.id] - x.sum(0)) ** 2).sum())
    assert len(got) == 1200
    assert np.allclose(own * np.sign((own * want).sum(0)), want, atol=1e-8)
    assert {r.component for r in whitened(spark, x.tolist())} == {1, 2, 3, 4, 5}


def test_whitening_of_large_numbers_and_of_equal_vectors(spark):
    far = 2 ** 40
    rows = whitened(spark, [[far, 0], [-far, 1], [far, 1], [-far, 0]])
    assert {abs(round(r.whitened, 9)) for r in rows} == {1} and rows[0].identity_error < 1e-9
    assert {int(r.deviation) for r in rows} == {16 * far ** 2 + 4}
    for same in ([[3, 4]] * 5, [[1, 2]], [None], [[]], []):
        assert whitened(spark, same) == []


def test_queries_over_tables(spark, odd):
    mixed = queries.source_mix(spark, odd)
    assert mixed.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert mixed.agg(F.sum("taken")).first()[0] == pytest.approx(mixed.agg(F.sum("size")).first()[0], abs=25)
    rows = queries.whitened_embeddings(spark, odd)
    whole = queries.table(spark, odd, "embeddings").where(
        "embedding is not null and not exists(embedding, v -> v is null or isnan(v) or abs(v) = double('inf'))").count()
    assert rows.count() == 32 * whole and rows.first().n == whole
