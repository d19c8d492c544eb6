from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from droughtlens.llm import phrases


def brute_force(rows: list, least: int, most: int) -> list[tuple]:
    """The best phrases by counting every phrase of every piece in plain dictionaries."""
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                count[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p in candidates:
            a = f[p]
            inside = any(len(q) > len(p) and 100 * f[q] >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q in candidates)
            if not inside:
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which few words are frequent, with pieces of all lengths and odd characters."""
    draw = random.Random(4)
    words = ["the", "The", "of", "a", "new", "york", "é", "É", "\x1c", "\x00x", "日本", "#", "|", "in", "spite"]
    texts = []
    for _ in range(700):
        text = []
        for _ in range(draw.choice([0, 3, 40, 90])):
            text.append(draw.choice(words[:draw.choice([2, 6, 15])]) + draw.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\x0b"]))
            if draw.random() < 0.05:
                text.append("In spite of the rain ")
        texts.append((draw.choice(["en", "en", "fr", None]), "".join(text)))
    return texts + [("en", None), ("de", "a b"), (None, ""), ("en", "Of the people " * 4000)]


@pytest.mark.parametrize("budget", [phrases.BUDGET, 300, 20])
def test_phrases_equal_plain_counts(spark, rows, budget):
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS part", "'x' AS phrase", "2 AS n")
    got = [tuple(r) for r in phrases.collocations(docs.repartition(5), 30, 40, budget=budget).collect()]
    assert sorted(got) == brute_force(rows, 30, 40)


def test_no_words_no_phrases(spark, odd_docs, empty_docs):
    assert phrases.collocations(empty_docs, part="source").count() == 0
    assert phrases.phrase_counts(odd_docs, 10**6, part="source").where("size > 0").count() == 0
