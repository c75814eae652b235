"""Language identification with a convolutional network over bytes.

A text's UTF-8 bytes are cut into fixed-length windows.  Each byte has a small
learned vector; filters of several widths slide over them, the largest response
of each filter feeds a softmax over the languages, and a text's score is the
mean over its windows, weighted by their bytes.  Training is plain numpy on a
bounded sample of labelled passages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
PASSAGES_PER_LANGUAGE = 400
UNDETERMINED = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")


@dataclass
class ByteNet:
    """Weights: byte vectors, filters (shorter ones zero-padded), output layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stacked byte vectors at each place and the filters' responses."""
        x = self.vectors[windows].reshape(len(windows), -1)
        places = windows.shape[1] - max(WIDTHS) + 1
        spans = np.lib.stride_tricks.as_strided(
            x, (len(x), places, max(WIDTHS) * DEPTH),
            (x.strides[0], DEPTH * x.itemsize, x.itemsize)).reshape(-1, max(WIDTHS) * DEPTH)
        return spans, (spans @ self.filters).reshape(len(x), places, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        _, r = self.responses(windows)
        hidden = np.maximum(r.max(axis=1) + self.bias, 0)
        return _softmax(hidden @ self.out + self.out_bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numbers such as a half or a Roman eight are none."""
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text))


def text_windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All of a text as windows, the last padded with zeros, and their bytes."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-len(raw) // WINDOW))
    padded = np.zeros(n * WINDOW, np.uint8)
    padded[:len(raw)] = raw
    sizes = np.full(n, WINDOW)
    sizes[-1] = len(raw) - WINDOW * (n - 1)
    return padded.reshape(n, WINDOW), sizes


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 64,
          rate: float = 0.004, seed: int = 7) -> ByteNet | None:
    """Fit the network by Adam; None without labelled text."""
    languages = sorted(set(labels))
    if not languages:
        return None
    pairs = [(w, languages.index(y)) for t, y in zip(texts, labels)
             for w, n in zip(*text_windows(t)) if n >= 24 or len(t) < 24]
    x, y = np.array([w for w, _ in pairs]), np.array([c for _, c in pairs])
    rng = np.random.default_rng(seed)
    wide, n_filters = max(WIDTHS) * DEPTH, FILTERS * len(WIDTHS)
    live = np.repeat(np.arange(wide)[:, None] < np.array(WIDTHS) * DEPTH, FILTERS, axis=1)
    net = ByteNet(languages, rng.normal(0, .3, (256, DEPTH)).astype("f4"),
                  (rng.normal(0, .2, (wide, n_filters)) * live).astype("f4"),
                  np.zeros(n_filters, "f4"),
                  rng.normal(0, .2, (n_filters, len(languages))).astype("f4"),
                  np.zeros(len(languages), "f4"))
    names = ("vectors", "filters", "bias", "out", "out_bias")
    first = {k: np.zeros_like(getattr(net, k)) for k in names}
    second = {k: np.zeros_like(getattr(net, k)) for k in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for low in range(0, len(x), batch):
            rows = order[low:low + batch]
            w, n = x[rows], len(rows)
            spans, r = net.responses(w)
            best = r.argmax(axis=1)
            top = np.take_along_axis(r, best[:, None], axis=1)[:, 0] + net.bias
            hidden = np.maximum(top, 0)
            d = _softmax(hidden @ net.out + net.out_bias)
            d[np.arange(n), y[rows]] -= 1
            d /= n
            dh = (d @ net.out.T) * (top > 0)
            spans = spans.reshape(n, -1, wide)
            peak = spans[np.arange(n)[:, None], best]
            grads = {"out": hidden.T @ d, "out_bias": d.sum(0), "bias": dh.sum(0),
                     "filters": np.einsum("nfw,nf->wf", peak, dh) * live}
            back = (dh[:, :, None] * net.filters.T[None]).reshape(n, n_filters, -1, DEPTH)
            places = best[:, :, None] + np.arange(max(WIDTHS))
            vectors = np.zeros_like(net.vectors)
            np.add.at(vectors, w[np.arange(n)[:, None, None], places], back)
            grads["vectors"] = vectors
            step += 1
            for k in names:
                first[k] += .1 * (grads[k] - first[k])
                second[k] += .001 * (grads[k] ** 2 - second[k])
                scale = np.sqrt(second[k] / (1 - .999 ** step)) + 1e-8
                value = getattr(net, k)
                value -= (rate * first[k] / (1 - .9 ** step) / scale).astype("f4")
    return net


def labelled_passages(docs: DataFrame, text: str = "text", label: str = "lang",
                      per_label: int = PASSAGES_PER_LANGUAGE, length: int = 1000
                      ) -> tuple[list[str], list[str]]:
    """A bounded sample: about ``per_label`` passages of each label, one per
    sampled text, each ``length`` characters from a place chosen by hash.

    Copies of a text are drawn together and count once, so a label's share is
    that of its distinct texts: a text with many copies displaces no other.
    """
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).agg(F.approx_count_distinct(text)).collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(v) for k, n in counts.items()
                           for v in (k, min(1.0, per_label / n))])
    place = F.abs(F.xxhash64(text, F.lit(1)))
    start = 1 + place % F.greatest(F.length(text) - length + 1, F.lit(1))
    rows = (known.where(F.pmod(F.xxhash64(text), F.lit(1 << 53))
                        < F.element_at(share, F.col(label)) * float(1 << 53))
            .select(F.substring(F.col(text), start.cast("int"), F.lit(length)).alias("t"),
                    F.col(label).alias("y"))
            .dropDuplicates().orderBy("t", "y").limit(2 * per_label * len(counts)).collect())
    return [r.t for r in rows], [r.y for r in rows]


def predict(text: Column, net: ByteNet | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each whole text.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when nothing was labelled.
    """

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        waiting: list[tuple[int, np.ndarray, np.ndarray]] = []
        sums = np.zeros((len(texts), len(net.languages) if net else 0))

        def flush() -> None:
            if not waiting:
                return
            p = net.probabilities(np.concatenate([w for _, w, _ in waiting]))
            p *= np.concatenate([s for *_, s in waiting])[:, None]
            np.add.at(sums, np.repeat([i for i, *_ in waiting], [len(s) for *_, s in waiting]), p)
            waiting.clear()

        size = 0
        for i, t in enumerate(texts):
            if net is None or t is None or not has_letter(t):
                continue
            windows, sizes = text_windows(t)
            for low in range(0, len(windows), 256):
                waiting.append((i, windows[low:low + 256], sizes[low:low + 256]))
                size += len(waiting[-1][1])
                if size >= 256:
                    flush()
                    size = 0
        flush()
        total = sums.sum(axis=1)
        for i in np.flatnonzero(total):
            k = int(sums[i].argmax())
            langs[i], scores[i] = net.languages[k], min(1.0, sums[i, k] / total[i])
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return run(text)


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text",
             label: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learning from ``labelled``.

    Columns of those names that ``docs`` already has are replaced.
    """
    net = train(*labelled_passages(labelled, text, label))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return (docs.select(*[F.col(f"`{c}`") for c in kept],
                        predict(F.col(text), net).alias("_found"))
            .select(*[F.col(f"`{c}`") for c in kept], "_found.lang_pred", "_found.score"))
