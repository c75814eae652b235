"""Personal data in texts: exact rules plus a learned character tagger.

The rules find e-mail addresses, IPv4 addresses, payment cards and phone
numbers with an international prefix.  The tagger (a bidirectional LSTM with
CRF transitions, trained here on labelled spans) adds what the rules miss, such
as phone numbers without the prefix.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tagger import PAD, Tagger, character_classes, train

KINDS = ("email", "ip", "card", "phone")
WINDOW, OVERLAP = 256, 48
WINDOWS_AT_ONCE = 2048
SAMPLE_DOCUMENTS = 1500
PASSAGE = 96

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never ends inside a run of digits, so starting only at the front of
# a run finds the same matches.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Checksum of payment card numbers."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Local characters before each ``@``, then a domain; linear in the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def rule_spans(text: str) -> list[Span]:
    """All rule matches as (kind, start, end), by kind and then start."""
    spans = _emails(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _made_up(kind: str, r: random.Random) -> str:
    """An invented item of a kind, in one of its usual forms."""
    n = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    w = lambda a, b: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(a, b)))
    if kind == "email":
        return f"{w(2, 9)}{r.choice(['', '.', '_', '-'])}{r.choice([w(1, 8), n(2)])}@{w(3, 9)}.{w(2, 3)}"
    if kind == "ip":
        return ".".join(str(r.randint(0, 255)) for _ in range(4))
    if kind == "card":
        return r.choice(["", " ", "-"]).join(n(4) for _ in range(4))
    return r.choice(["+{0} ({1}) {2}-{3}", "+{0} {1} {2} {3}", "({1}) {2}-{3}", "{1}-{2}-{3}"]
                    ).format(r.randint(1, 99), n(3), n(3), n(4))


def _harmless(r: random.Random) -> str:
    """Invented figures that are no personal data."""
    return r.choice(["{0}-{1:02}-{2:02}", "{3}", "{3}.{1}", "{4}", "{1}:{2:02}", "v{1}.{2}.{1}",
                     "${3}.{2:02}", "{3}%", "{0}-{0}", "#{4}", "({0})", "{3},{5}"]).format(
        r.randint(1900, 2030), r.randint(1, 12), r.randint(1, 28), r.randint(0, 999),
        r.randint(10 ** 4, 10 ** 7), r.randint(100, 999))


def fit_tagger(passages: list[str], seed: int = 5) -> Tagger:
    """Train on the passages' own rule spans and on invented items set into
    them; passages without either teach what to leave alone."""
    r = random.Random(seed)
    passages = [p for p in passages if p.strip()] or ["a few words of text "]
    x, y = [], []
    for k in range(1600):
        text = r.choice(passages)
        spans = rule_spans(text)
        kind = r.choice([*KINDS, "phone", None, None, "figure"])
        if kind:
            item = _harmless(r) if kind == "figure" else _made_up(kind, r)
            cut = text.find(" ", r.randint(0, max(0, len(text) - 30))) + 1
            spans = [s for s in spans if s[2] <= cut] + [
                (s[0], s[1] + len(item) + 1, s[2] + len(item) + 1) for s in spans if s[1] >= cut]
            text = f"{text[:cut]}{item}{r.choice(' ,;')}{text[cut:]}"
            if kind != "figure":
                spans.append((kind, cut, cut + len(item)))
        low = r.randint(0, max(0, min([s[1] for s in spans], default=0)))
        classes = np.full(PASSAGE, PAD, np.uint8)
        tags = np.zeros(PASSAGE, np.int64)
        part = character_classes(text)[low:low + PASSAGE]
        classes[:len(part)] = part
        for name, a, b in spans:
            tags[max(0, a - low):max(0, b - low)] = KINDS.index(name) + 1
        x.append(classes)
        y.append(tags)
    return train(np.array(x), np.array(y), ["outside", *KINDS])


def tag_texts(texts: list[str], net: Tagger) -> list[list[Span]]:
    """Tagged spans of whole texts.

    Texts are cut into overlapping windows, which are scored together.  Within an
    overlap each character keeps the scores of the window in whose inside it lies
    deeper.  One best path is then found over the joined scores of each text, so
    the seams between windows leave no trace.  Scores wait only up to the last
    character that is surely outside, so a long text takes little memory.
    """
    step, half = WINDOW - OVERLAP, OVERLAP // 2
    classes = [character_classes(t) for t in texts]
    counts = [max(1, -(-(len(c) - OVERLAP) // step)) for c in classes]
    # All texts in one row, each followed by a place that is outside.
    starts = np.cumsum([0] + [len(c) + 1 for c in classes])
    joined = np.zeros(starts[-1], np.uint8)
    outside = np.zeros((1, len(net.labels)), np.float32)
    outside[0, 0] = 1e4
    places = [(i, k * step, k == n - 1) for i, n in enumerate(counts) for k in range(n)]
    waiting, done = [], 0
    for low in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[low:low + WINDOWS_AT_ONCE]
        x = np.full((len(part), WINDOW), PAD, np.uint8)
        for row, (i, at, _) in zip(x, part):
            own = classes[i][at:at + WINDOW]
            row[:len(own)] = own
        scores = net.emissions(np.ascontiguousarray(x.T)).transpose(2, 0, 1)
        for own, (i, at, last) in zip(scores, part):
            waiting.append(own[half if at else 0:len(classes[i]) - at if last else WINDOW - half])
            if last:
                waiting.append(outside)
        ready = np.concatenate(waiting)
        sure = np.flatnonzero(net.surely_outside(ready))
        upto = sure[-1] + 1 if len(sure) else 0
        joined[done:done + upto] = net.decode_whole(ready[:upto])
        waiting, done = [ready[upto:]], done + upto
    paths = [joined[a:a + len(c)] for a, c in zip(starts, classes)]
    found = []
    for path in paths:
        edges = np.flatnonzero(np.diff(path, prepend=0, append=0))
        found.append([(KINDS[path[a] - 1], int(a), int(b))
                      for a, b in zip(edges[:-1], edges[1:]) if path[a]])
    return found


_DIGITS = {"ip": (4, 12), "card": (13, 19), "phone": (9, 15)}


def _plausible(text: str, span: Span) -> bool:
    """Whether a tagged span has the parts that its kind cannot lack."""
    kind, a, b = span
    item = text[a:b]
    if kind == "email":
        return "@" in item[1:-1] and "." in item
    low, high = _DIGITS[kind]
    digits = _NOT_DIGIT.sub("", item)
    return (low <= len(digits) <= high and not any(c.isalpha() for c in item)
            and (kind != "ip" or item.count(".") == 3) and (kind != "card" or luhn(digits)))


def find_spans(texts: list[str], net: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text the rule spans, and all spans with the tagger's additions.

    A tagged span is added when it overlaps no rule span and is plausible.
    """
    out = []
    for text, tagged in zip(texts, tag_texts(texts, net)):
        base = rule_spans(text)
        more = []
        for kind, a, b in tagged:
            while a < b and text[a] in " ,;:.\n":
                a += 1
            while a < b and text[b - 1] in " ,;:.\n(":
                b -= 1
            if all(b <= s or e <= a for _, s, e in base) and _plausible(text, (kind, a, b)):
                more.append((kind, a, b))
        out.append((base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def sample_passages(docs: DataFrame, text: str = "text",
                    documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Passages of about ``documents`` texts chosen by hash, for training."""
    share = documents / max(1, docs.count())
    place = F.abs(F.xxhash64(text, F.lit(2))) % F.greatest(F.length(text) - 200, F.lit(1))
    rows = (docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)
            .select(F.substring(F.col(text), (place + 1).cast("int"), F.lit(PASSAGE)).alias("t"))
            .where(F.col("t").isNotNull()).dropDuplicates()
            .orderBy("t").limit(2 * documents).collect())
    return [r.t for r in rows]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(text: Column, net: Tagger) -> Column:
    """Struct of ``base`` (rule spans) and ``spans`` (all spans) of a text.

    Places count code points, ends excluded.  A null text is empty and has none.
    """

    @F.pandas_udf(f"base {SPANS}, spans {SPANS}")
    def run(texts: pd.Series) -> pd.DataFrame:
        named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        found, group, size = [], [], 0
        for t in texts:
            group.append(t or "")
            size += len(group[-1])
            if size >= WINDOWS_AT_ONCE * WINDOW // 2:
                found += find_spans(group, net)
                group, size = [], 0
        found += find_spans(group, net)
        return pd.DataFrame({"base": [named(b) for b, _ in found],
                             "spans": [named(s) for _, s in found]})

    return run(text)
