"""Find credentials in texts with a trigram index that spares most texts the regex.

From each rule's pattern follow the trigrams that every match must contain, as
alternatives of sets. Each batch of documents gets an inverted index from those
trigrams to documents; intersected postings give the candidates, which the regex then
verifies. A pattern that implies no trigram is run over every text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from droughtlens.llm.rows import map_texts


class Rule(NamedTuple):
    kind: str
    pattern: str
    min_chars: int = 0  # least length of the counted group; shorter matches are dropped
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    # Shorter runs of hex digits would be dropped: asking for 16 finds the same runs faster.
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of widely used credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES

GAP = "\0"  # stands for any text in the outline of a pattern
MOST_OUTLINES = 512
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def outlines(nodes) -> set[str]:
    """What a parsed pattern can match, with :data:`GAP` for parts that are not fixed."""
    found = {""}
    for kind, value in nodes:
        match str(kind):
            case "LITERAL":
                part = {chr(value)}
            case "IN" if len(value) <= 4 and all(str(k) == "LITERAL" for k, _ in value):
                part = {chr(v) for _, v in value}
            case "SUBPATTERN":
                part = outlines(value[3])
            case "BRANCH":
                part = set().union(*map(outlines, value[1]))
            case "MAX_REPEAT" | "MIN_REPEAT" if value[:2] == (0, 1):
                part = {""} | outlines(value[2])
            case "MAX_REPEAT" | "MIN_REPEAT" if value[0] > 0:
                part = {x + GAP for x in outlines(value[2])}
            case _:
                part = {GAP}
        found = {a + b for a, b in product(found, part)}
        if len(found) > MOST_OUTLINES:
            found = {GAP}
    return found


def required_trigrams(pattern: str) -> list[frozenset[bytes]]:
    """Alternatives, each a set of lower-case trigrams; a match contains all of at least one set.

    An empty list means that a match need not contain any particular trigram.
    """
    sets = set()
    for outline in outlines(regex_parser.parse(pattern)):
        raw = outline.encode().translate(LOWER)
        sets.add(frozenset(raw[i:i + 3] for i in range(len(raw) - 2) if 0 not in raw[i:i + 3]))
    # A set that contains another one adds nothing to it.
    return [] if frozenset() in sets else [s for s in sets if not any(o < s for o in sets)]


class TrigramIndex:
    """Postings, for a batch of texts, of the trigrams that some rule asks for."""

    def __init__(self, texts: list[str], trigrams: list[bytes]):
        coded = [x.encode("utf-8", "surrogatepass").translate(LOWER) for x in texts]
        ends = np.cumsum([len(x) + 1 for x in coded])
        raw = np.frombuffer(b"\0".join(coded), np.uint8).astype(np.uint32)
        codes = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        wanted = np.zeros(1 << 24, bool)
        wanted[[int.from_bytes(t) for t in trigrams]] = True
        at = np.flatnonzero(wanted[codes])
        codes, rows = codes[at], np.searchsorted(ends, at, "right")
        self.postings = {t: np.unique(rows[codes == int.from_bytes(t)]) for t in trigrams}

    def candidates(self, alternatives: list[frozenset[bytes]]) -> np.ndarray:
        """Rows that hold every trigram of one of the sets."""
        rows = [reduce(np.intersect1d, (self.postings[t] for t in s)) for s in alternatives]
        return np.unique(np.concatenate(rows))


def find_secrets(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[dict]]:
    """Spans of each text: rule, start and end in characters, by start and then order of the rules."""
    queries = {r: required_trigrams(r.pattern) for r in rules}
    index = TrigramIndex(texts, sorted({t for q in queries.values() for s in q for t in s}))
    found: list[list[tuple]] = [[] for _ in texts]
    for order, rule in enumerate(rules):
        pattern, query = re.compile(rule.pattern), queries[rule]
        for row in index.candidates(query).tolist() if query else range(len(texts)):
            for m in pattern.finditer(texts[row]):
                if len(m[rule.group]) >= rule.min_chars:
                    found[row].append((m.start(), order, m.end()))
    return [[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(x)] for x in found]


def with_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) spans in characters, end exclusive.

    Matches of one rule do not overlap; those of different rules may. A null or empty
    text has none. Each row stands alone, so repeated rows and null keys need no care.
    """
    return map_texts(docs, text, lambda: lambda texts: {"secrets": find_secrets(texts, rules)},
                     "secrets array<struct<kind:string,start:int,end:int>>")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: base findings by kind, a digest of the base spans, and all spans as text."""
    found = with_secrets(docs.select(key, text), text)

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        key, *[F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(listed(of(*[r.kind for r in BASE_RULES])), 256).alias("base_sha256"), listed("secrets").alias("spans"),
    )
