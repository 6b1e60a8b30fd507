"""Phrase mining against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spikesift.llm import collocations as mining
from spikesift.llm.collocations import collocations, leading
from tests.llm.test_dedup import LOWER


def expected(rows, least: int, longest: int = 3) -> dict[str, list[tuple]]:
    f, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            f.update((lang or "und", *w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inner = {}
    for p, a in often.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                q = (p[0], *p[i : i + k])
                inner[q] = max(inner.get(q, 0), a)
    out = {}
    for p, a in often.items():
        if 100 * inner.get(p, 0) < 50 * a:
            cuts = [(f[p[:c]], f[(p[0], *p[c:])], c) for c in range(2, len(p))]
            score, _, left, right = min((10**6 * a * a // (x * y), c, x, y) for x, y, c in cuts)
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right, n[p[0]]))
    return {lang: sorted(x) for lang, x in out.items()}


def texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts whose words stand together in a few phrases."""
    r = random.Random(seed)
    words = ["the", "a", "new", "york", "été", "漢字", "of", "x1", "City", "it's", *(f"w{i}" for i in range(40))]
    phrases = ["new York city", "of the", "été of 漢字", "w1 w2 w3 w4"]
    part = lambda: r.choice(phrases) if r.random() < 0.3 else r.choice(words)
    text = lambda: "".join(part() + r.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "\xa0"]) for _ in range(r.randint(0, 40)))
    return [(text(), r.choice(["en", "en", "de", None, "und"])) for _ in range(n)] + [(None, "en"), ("", None), ("the", "fr"), (" ,. ", "fr")]


@pytest.mark.parametrize(("shard", "least", "longest"), [(1 << 21, 10, 3), (2000, 20, 3), (300, 5, 4)])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard, least, longest):
    monkeypatch.setattr(mining, "SHARD_WORDS", shard)
    monkeypatch.setattr(mining, "GROUP_ROWS", 50)
    rows = texts(3, 900)
    docs = spark.createDataFrame([(*x, 1, "w", None) for x in rows], "text string, lang string, n int, word string, a int").repartition(3)
    out = leading(collocations(docs, least, longest), 30).collect()
    want = [(lang, i, -x[1], x[2].decode(), *x[3:], -x[0]) for lang, all_ in expected(rows, least, longest).items() for i, x in enumerate(all_[:30], 1)]
    assert sorted((r["lang"], r["rank"], r["a"], r["phrase"], r["l"], r["r"], r["n"], r["score"]) for r in out) == sorted(want)
    assert len(want) > 50


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("one word", "en")], "text string, lang string")).count() == 0
