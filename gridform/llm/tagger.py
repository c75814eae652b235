"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Arrays are laid out feature by window, so each gate of a step is one contiguous
block over all windows of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 8
INPUT = 6
SYMBOLS = "\n .@-_+%()[]{}<>:/\\,;=\"'*#&!?"
CLASSES = 4 + len(SYMBOLS) + 1          # other, digit, lower, upper, symbols, padding
PAD = CLASSES - 1


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for lows, k in (("0123456789", 1), ("abcdefghijklmnopqrstuvwxyz", 2),
                    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3)):
        table[[ord(c) for c in lows]] = k
    for k, c in enumerate(SYMBOLS, 4):
        table[ord(c)] = k
    return table


_TABLE = _class_table()


def character_classes(text: str) -> np.ndarray:
    """Class of every code point; those beyond 255 count as 'other'."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return _TABLE[np.where(codes < 256, codes, 0)]


@dataclass
class Tagger:
    """Weights; ``labels`` start with the outside label."""

    labels: list[str]
    embed: np.ndarray        # (INPUT, CLASSES)
    ahead: np.ndarray        # (4 HIDDEN, HIDDEN + INPUT + 1), gates: forget, in, out, cell
    back: np.ndarray
    emit: np.ndarray         # (labels, 2 HIDDEN + 1)
    moves: np.ndarray        # (from label, to label)

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Label scores (time, label, window) of windows (time, window)."""
        steps, n = x.shape
        out = np.empty((steps, len(self.labels), n), np.float32)
        half = np.ones((4 * HIDDEN, 1), np.float32)
        half[:3 * HIDDEN] = .5           # sigmoid(z) = (1 + tanh(z / 2)) / 2
        for weights, order, emit in (
                (self.ahead, range(steps), self.emit[:, :HIDDEN]),
                (self.back, range(steps - 1, -1, -1), self.emit[:, HIDDEN:2 * HIDDEN])):
            w = weights * half
            state = np.zeros((HIDDEN + INPUT + 1, n), np.float32)
            state[-1] = 1
            cell = np.zeros((HIDDEN, n), np.float32)
            gates = np.empty((4 * HIDDEN, n), np.float32)
            tmp = np.empty_like(cell)
            first = weights is self.ahead
            for t in order:
                np.take(self.embed, x[t], axis=1, out=state[HIDDEN:-1], mode="clip")
                np.matmul(w, state, out=gates)
                np.tanh(gates, out=gates)
                open_ = gates[:3 * HIDDEN]
                open_ *= .5
                open_ += .5
                cell *= open_[:HIDDEN]
                np.multiply(open_[HIDDEN:2 * HIDDEN], gates[3 * HIDDEN:], out=tmp)
                cell += tmp
                np.tanh(cell, out=tmp)
                np.multiply(tmp, open_[2 * HIDDEN:], out=state[:HIDDEN])
                if first:
                    np.matmul(emit, state[:HIDDEN], out=out[t])
                else:
                    out[t] += emit @ state[:HIDDEN]
        out += self.emit[:, 2 * HIDDEN:]
        return out

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best label path (time, window) by the Viterbi recursion."""
        steps, k, n = scores.shape
        best = scores.copy()
        for t in range(1, steps):
            if n < 64:                   # few windows: one call costs less than many
                best[t] += (best[t - 1][:, None] + self.moves[:, :, None]).max(axis=0)
                continue
            for j in range(k):
                top = best[t - 1, 0] + self.moves[0, j]
                for i in range(1, k):
                    np.maximum(top, best[t - 1, i] + self.moves[i, j], out=top)
                best[t, j] += top
        path = np.empty((steps, n), np.uint8)
        path[-1] = best[-1].argmax(axis=0)
        for t in range(steps - 1, 0, -1):
            path[t - 1] = (best[t - 1] + self.moves[:, path[t]]).argmax(axis=0)
        return path

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Places (of place-by-label scores) that every best path leaves outside:
        no pair of neighbours makes up for the lead in score."""
        m = self.moves
        limit = (m - m[:, :1]).max(axis=0) + (m - m[:1]).max(axis=1)
        return (scores[:, :1] > scores[:, 1:] + limit[1:]).all(axis=1)

    def decode_whole(self, scores: np.ndarray) -> np.ndarray:
        """Best labels of a whole text from its scores (place, label); before and
        after it lies the outside.

        The best path is outside at sure places, so it falls into the runs between
        them, which are decoded side by side.
        """
        path = np.zeros(len(scores), np.uint8)
        edges = np.flatnonzero(np.diff(self.surely_outside(scores), prepend=True, append=True))
        low, high = edges[::2], edges[1::2]
        sizes = np.frexp(high - low)[1]
        for size in np.unique(sizes):
            a, b = low[sizes == size], high[sizes == size]
            at = b - np.arange((b - a).max() + 1, 0, -1)[:, None]      # one place outside comes first
            own = at >= a
            part = np.where(own[:, None], scores[at].transpose(0, 2, 1), 0)
            part[:, 0][~own] = 1e4
            part[-1] += self.moves[:, :1]
            path[at[own]] = self.decode(part.astype(np.float32))[own]
        return path


def _sigmoid(z):
    return .5 * (1 + np.tanh(.5 * z))


def _run(weights, x, order):
    """LSTM over time, keeping what the backward pass needs."""
    n, kept = x.shape[2], []
    h = np.zeros((HIDDEN, n), np.float32)
    c = np.zeros_like(h)
    hs = np.empty((x.shape[0], HIDDEN, n), np.float32)
    for t in order:
        s = np.concatenate([h, x[t], np.ones((1, n), np.float32)])
        g = weights @ s
        f, i, o = (_sigmoid(g[k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        u, before = np.tanh(g[3 * HIDDEN:]), c
        c = f * c + i * u
        tc = np.tanh(c)
        h = o * tc
        hs[t] = h
        kept.append((t, s, f, i, o, u, before, tc))
    return hs, kept


def _run_back(weights, kept, dhs, dx):
    """Gradient of the weights; adds the inputs' gradient to ``dx``."""
    dw = np.zeros_like(weights)
    dh = dc = 0
    for t, s, f, i, o, u, before, tc in reversed(kept):
        dh = dh + dhs[t]
        dc = dc + dh * o * (1 - tc * tc)
        dg = np.concatenate([dc * before * f * (1 - f), dc * u * i * (1 - i),
                             dh * tc * o * (1 - o), dc * i * (1 - u * u)])
        dw += dg @ s.T
        ds = weights.T @ dg
        dx[t] += ds[HIDDEN:-1]
        dh, dc = ds[:HIDDEN], dc * f
    return dw


def _crf_gradient(scores, moves, y):
    """Gradient of the CRF's negative log-likelihood for scores and moves."""
    steps, k, n = scores.shape
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    m = np.exp(moves)
    a, b = np.empty_like(e), np.ones_like(e)
    a[0] = e[0] / e[0].sum(0)
    for t in range(1, steps):
        a[t] = (m.T @ a[t - 1]) * e[t]
        a[t] /= a[t].sum(0)
    for t in range(steps - 2, -1, -1):
        b[t] = m @ (b[t + 1] * e[t + 1])
        b[t] /= b[t].sum(0)
    p = a * b
    p /= p.sum(axis=1, keepdims=True)
    dm = np.zeros_like(moves)
    for t in range(1, steps):
        pair = a[t - 1][:, None] * m[:, :, None] * (e[t] * b[t])[None]
        dm += (pair / pair.sum((0, 1))).sum(2)
        np.add.at(dm, (y[t - 1], y[t]), -1)
    t, w = np.indices(y.shape)
    p[t, y, w] -= 1
    return p, dm


def train(x: np.ndarray, y: np.ndarray, labels: list[str], epochs: int = 10,
          batch: int = 128, rate: float = .02, seed: int = 3) -> Tagger:
    """Fit a tagger by Adam on windows ``x`` and labels ``y``, (window, time)."""
    rng = np.random.default_rng(seed)
    wide = HIDDEN + INPUT + 1
    draw = lambda *shape: rng.normal(0, .3, shape).astype("f4")
    net = Tagger(labels, draw(INPUT, CLASSES), draw(4 * HIDDEN, wide), draw(4 * HIDDEN, wide),
                 draw(len(labels), 2 * HIDDEN + 1), np.zeros((len(labels),) * 2, "f4"))
    names = ("embed", "ahead", "back", "emit", "moves")
    first = {k: np.zeros_like(getattr(net, k)) for k in names}
    second = {k: np.zeros_like(getattr(net, k)) for k in names}
    step, total = 0, epochs * -(-len(x) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for low in range(0, len(x), batch):
            xs, ys = x[order[low:low + batch]].T, y[order[low:low + batch]].T
            vectors = net.embed[:, xs].transpose(1, 0, 2)
            ha, ka = _run(net.ahead, vectors, range(len(xs)))
            hb, kb = _run(net.back, vectors, range(len(xs) - 1, -1, -1))
            h = np.concatenate([ha, hb, np.ones_like(ha[:, :1])], axis=1)
            d, dm = _crf_gradient(np.matmul(net.emit, h), net.moves, ys)
            d, dm = (d / xs.shape[1]).astype("f4"), dm / xs.shape[1]
            dh = np.matmul(net.emit.T, d)
            dx = np.zeros_like(vectors)
            grads = {"moves": dm, "emit": np.einsum("tkn,thn->kh", d, h),
                     "ahead": _run_back(net.ahead, ka, dh[:, :HIDDEN], dx),
                     "back": _run_back(net.back, kb, dh[:, HIDDEN:2 * HIDDEN], dx)}
            de = np.zeros((CLASSES, INPUT), "f4")
            np.add.at(de, xs, dx.transpose(0, 2, 1))
            grads["embed"] = de.T
            size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            step += 1
            pace = rate * (1 - .9 * step / total)
            for k in names:
                g = grads[k] / max(1, size / 5)
                first[k] += .1 * (g - first[k])
                second[k] += .01 * (g * g - second[k])
                value = getattr(net, k)
                value -= (pace * first[k] / (1 - .9 ** step)
                          / (np.sqrt(second[k] / (1 - .99 ** step)) + 1e-8)).astype("f4")
    return net
