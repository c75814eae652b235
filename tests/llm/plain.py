"""Plain Python versions of the corpus operators, for comparison in tests."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np

FREE = re.compile(r"[0-9]")


def matches(pattern: str, text: str, fits) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if fits(m)]


def digits(m) -> str:
    return "".join(FREE.findall(m.group()))


def luhn(number: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(number)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal(text: str) -> dict[str, list[tuple[int, int]]]:
    return {
        "email": matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True),
        "ip": matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text,
                      lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": matches(r"[0-9]([\x20-]?[0-9])+", text,
                        lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": matches(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 8 <= len(digits(m)) <= 15),
    }


def secret(text: str) -> dict[str, list[tuple[int, int]]]:
    assign = (r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
    return {"assign": matches(assign, text, lambda m: len(m.group(1)) >= 6),
            "access": matches(r"AKIA[A-Z0-9]+", text, lambda m: len(m.group()) >= 20),
            "hex": matches(r"[0-9a-f]+", text, lambda m: len(m.group()) >= 24)}


def joined(spans, by_place: bool = False) -> str:
    rows = [(k, kind, a, b) for k, (kind, s) in enumerate(spans.items()) for a, b in s]
    rows.sort(key=lambda r: (r[2], r[0]) if by_place else (r[0], r[2]))
    return ",".join(f"{kind}:{a}:{b}" for _, kind, a, b in rows)


def sha256(text) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def linked(ids, links) -> dict:
    """Smallest id that links reach, for every id."""
    low = {i: i for i in ids}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        low[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_set(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_documents(texts: dict[int, str | None], least: float = 0.8) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    ids = sorted(sets)
    return linked(ids, [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
                        if sets[a] and sets[b] and min(len(sets[a]), len(sets[b]))
                        >= least * max(len(sets[a]), len(sets[b]))
                        and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])])


def usable(v) -> bool:
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def near_vectors(vectors: dict, cosine: float = 0.9) -> dict[int, tuple[int, int]]:
    ids = [i for i, v in vectors.items() if usable(v) and any(v)]
    links = []
    if ids:
        x = np.array([vectors[i] for i in ids], float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        links = [(ids[a], ids[b]) for a, b in np.argwhere(x @ x.T >= cosine) if a != b]
    low = linked(vectors, links)
    return {i: (sum(a == i for a, _ in links), low[i]) for i in vectors}


def best_products(vectors: dict, k: int, every: int = 20) -> list[tuple[int, int, int, int]]:
    whole = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors.items() if usable(v)}
    out = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out
