"""Secrets in texts, found with DataFrame functions alone.

Three rules find assignments, access keys and long hexadecimal strings.  Two
character Markov models add what the rules miss: one of random strings, one of
ordinary identifiers and words, both trained on labelled samples.  A token is
added when the random model explains it better by a clear log-likelihood ratio.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Characters the models tell apart.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SAMPLE_DOCUMENTS = 20_000
MIN_RATIO = 1.0          # nats per character pair
PRIOR = 5.0              # pairs that the ordinary model's prior counts for
SPAN = "struct<start:int,rank:int,end:int,text:string>"
#: Matches, and characters, that are worked on together: a text's cost grows with
#: its length times these, not with the square of its length.
MATCHES_TOGETHER = 256
TEXT_TOGETHER = 4096


def _bound(value: Column, work) -> Column:
    """``work(value)`` with the value computed once, also inside functions over arrays."""
    return F.transform(F.array(value), work)[0]


def _in_parts(size: Column, part: int, work) -> Column:
    """Array of ``work(k)`` for each part k of ``size`` items, at least one."""
    last = F.floor(F.greatest(size - 1, F.lit(0)) / part).cast("int")
    return F.transform(F.sequence(F.lit(0), last), work)


def spans_of(text: Column, pattern: str, rank: int) -> Column:
    """Leftmost matches that do not overlap, as structs with code-point places.

    The text between the matches gives each match's start by adding lengths, first
    within parts of the matches and then over the parts.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"),
                     F.expr(f"cast(array() as array<{SPAN}>)").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        a = state["at"] + F.length(pair["gap"])
        b = a + F.length(pair["hit"])
        span = F.struct(a.alias("start"), F.lit(rank).alias("rank"), b.alias("end"),
                        pair["hit"].alias("text"))
        return F.struct(b.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def after(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["rank"].alias("rank"),
            (s["end"] + state["at"]).alias("end"), s["text"].alias("text")))
        return F.struct((state["at"] + part["at"]).alias("at"),
                        F.concat(state["parts"], F.array(moved)).alias("parts"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    parts = _bound(pairs, lambda pairs: _in_parts(F.size(pairs), MATCHES_TOGETHER, lambda k: F.aggregate(
        F.slice(pairs, k * MATCHES_TOGETHER + 1, MATCHES_TOGETHER), start, step)))
    nothing = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("parts"))
    joined = F.aggregate(parts, nothing, after, lambda s: F.flatten(s["parts"]))
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    return F.when(text.rlike(pattern), joined).otherwise(none)


def rule_spans(text: Column) -> Column:
    """All rule matches of a text; an assigned value needs six characters."""
    assigned = F.filter(spans_of(text, ASSIGN, 0),
                        lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 1)) >= 6)
    return F.concat(assigned, spans_of(text, ACCESS, 1), spans_of(text, HEX, 2))


def character_pairs(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters per label of (label, token) rows."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1),
                        lambda i: F.substring(F.col("token"), i, F.lit(2)))
    return (samples.where(F.length("token") >= 2)
            .select("label", F.explode(pairs).alias("pair"))
            .groupBy("label", "pair").agg(F.count("*").alias("n")))


def labelled_tokens(docs: DataFrame, text: str = "text",
                    documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(label, token) rows from about ``documents`` texts chosen by hash: 1 for
    what the rules call secret, 0 for the words and identifiers of the rest."""
    share = documents / max(1, docs.count())
    rows = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)
    value = F.when(F.col("s.rank") == 0, F.regexp_extract("s.text", ASSIGN, 1)
                   ).otherwise(F.col("s.text"))
    secret = rows.select(F.explode(rule_spans(F.col(text))).alias("s")).select(
        F.lit(1).alias("label"), value.alias("token"))
    plain = F.regexp_replace(F.regexp_replace(F.col(text), ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    words = rows.select(F.lit(0).alias("label"), F.explode(
        F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), 0)).alias("token"))
    return secret.unionByName(words)


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each character pair.

    With few samples the random model tends to a uniform choice and the ordinary
    one to how often a character follows any other.  The table holds one row per
    first character.
    """
    k = len(ALPHABET)
    counts = [[[0.0] * k for _ in range(k)] for _ in range(2)]
    for r in character_pairs(samples).collect():        # at most 2 x alphabet^2 pairs
        a, b = ALPHABET.find(r.pair[0]), ALPHABET.find(r.pair[1])
        if a >= 0 and b >= 0:
            counts[r.label][a][b] += r.n
    followers = [sum(row[b] for row in counts[0]) + .5 for b in range(k)]
    table = []
    for a in range(k):
        secret, ordinary = sum(counts[1][a]), sum(counts[0][a])
        for b in range(k):
            # Half uniform, so random strings over other alphabets stay likely.
            random = .5 * counts[1][a][b] / secret + .5 / k if secret else 1 / k
            plain = (counts[0][a][b] + PRIOR * followers[b] / sum(followers)) / (ordinary + PRIOR)
            table.append(math.log(random / plain))
    return table


def ratio(token: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio over a token's neighbouring characters."""
    scores = F.expr("cast(split('" + ",".join(f"{v:.4f}" for v in table)
                    + "', ',') as array<double>)")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    total = F.aggregate(F.sequence(F.lit(2), F.length(token)), F.lit(0.0),
                        lambda s, i: s + F.get(scores, place(i - 1) * len(ALPHABET) + place(i)))
    return total / (F.length(token) - 1)


def _free(tokens: Column, base: Column, length: Column) -> Column:
    """Tokens that no base span overlaps; each part of the text is searched alone."""
    def part(k: Column) -> Column:
        low = k * TEXT_TOGETHER
        own = F.filter(tokens, lambda t: (t["start"] >= low) & (t["start"] < low + TEXT_TOGETHER))
        # Tokens do not overlap, so the last one ends last.
        return _bound(own, lambda own: _bound(
            F.filter(base, lambda b: (b["end"] > low) & (b["start"] < F.get(own, F.size(own) - 1)["end"])),
            lambda near: F.filter(own, lambda t: ~F.exists(
                near, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))))

    return F.when(F.size(tokens) > 0, F.flatten(_in_parts(length, TEXT_TOGETHER, part))).otherwise(tokens)


def find_secrets(docs: DataFrame, table: list[float], text: str = "text") -> DataFrame:
    """Add ``base`` (rule spans) and ``spans`` (all), ordered by place.

    A null text is empty and has no spans.  Tokens that touch a rule span are
    not added again.  Columns named ``base`` or ``spans`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("base", "spans")]
    tokens = "tokens" + "_" * max(map(len, docs.columns))       # a name of its own
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rules = docs.select(*kept, F.array_sort(rule_spans(whole)).alias("base"),
                        spans_of(whole, TOKEN, 3).alias(tokens))
    more = F.filter(_free(F.col(tokens), F.col("base"), F.length(whole)),
                    lambda t: ratio(t["text"], table) >= MIN_RATIO)
    return rules.select(*kept, "base", F.array_sort(F.concat("base", more)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; a null text stays null.

    Overlapping spans are masked together.  ``spans`` are ordered by place.
    """
    def step(state: Column, s: Column) -> Column:
        gap = F.substring(state["own"], state["at"] + 1, F.greatest(s["start"] - state["low"] - state["at"], F.lit(0)))
        shown = F.when(s["start"] - state["low"] >= state["at"], F.lit(mask)).otherwise(F.lit(""))
        return F.struct(state["low"].alias("low"), state["own"].alias("own"),
                        F.greatest(state["at"], s["end"] - state["low"]).alias("at"),
                        F.concat(state["out"], gap, shown).alias("out"))

    def part(k: Column) -> Column:
        """One part of the text; a span that began before it is masked there."""
        low = k * TEXT_TOGETHER
        begun = F.filter(spans, lambda s: (s["start"] < low) & (s["end"] > low))
        at = F.coalesce(F.array_max(F.transform(begun, lambda s: s["end"])) - low, F.lit(0))
        start = F.struct(low.alias("low"), F.substring(text, low + 1, F.lit(TEXT_TOGETHER)).alias("own"),
                         at.alias("at"), F.lit("").alias("out"))
        return F.aggregate(F.filter(spans, lambda s: (s["start"] >= low) & (s["start"] < low + TEXT_TOGETHER)), start, step,
                           lambda s: F.concat(s["out"], F.substring(s["own"], s["at"] + 1, F.lit(TEXT_TOGETHER))))

    whole = F.array_join(_in_parts(F.length(text), TEXT_TOGETHER, part), "")
    return F.when(F.size(spans) > 0, whole).otherwise(text)
