"""Line, near-duplicate and repeated-passage removal against plain Python versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from spikesift.llm.language import identify_language
from spikesift.llm.line_dedup import dedup_lines
from spikesift.llm.near_dups import near_duplicates
from spikesift.llm.passages import remove_repeated_passages

SPACES = "\t\n\x0b\x0c\r "
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus(seed: int = 1, n: int = 150) -> list[tuple[int, str | None]]:
    """Made-up texts with shared lines, exact copies, edited copies and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß日") for _ in range(r.randint(1, 7))) for _ in range(300)]
    line = lambda: " ".join(r.choice(words) for _ in range(r.randint(3, 25)))
    common = [line() + " " * r.randint(0, 2) for _ in range(12)]
    out: list[tuple[int, str | None]] = []
    for i in range(n):
        if i > 20 and r.random() < 0.5:
            w = (r.choice(out[:20] if r.random() < 0.5 else out)[1] or "").split(" ")
            for _ in range(r.randint(0, 3)):
                w[r.randrange(len(w))] = r.choice(words)
            out.append((i, " ".join(w)))
        else:
            lines = [r.choice(common) if r.random() < 0.3 else line() for _ in range(r.randint(1, 12))]
            out.append((i, "\n".join(x.upper() if r.random() < 0.1 else x for x in lines)))
    odd = [None, "", " \n\t ", "\n\n", "a", "One two three", "one TWO  three", "x" * 3000, "long " * 30_000, "\x00 nul \x1c byte"]
    return out + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = corpus()
    random.Random(2).shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


def key_of(line: str) -> str:
    return line.strip(SPACES).translate(LOWER)


def test_repeated_lines_stay_only_in_the_last_document(docs):
    rows, df = docs
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key_of(line)) >= 40:
                holders[key_of(line)].add(i)
    want = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(holders.get(key_of(x), ())) >= 5 and max(holders[key_of(x)]) != i)]
        want[i] = (len(lines), len(lines) - len(kept), None if t is None else "\n".join(kept))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in dedup_lines(df).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 50


def alike(n: int, a: str, b: str) -> str:
    """Half of a made-up pair of 2**n letters: the pair's polynomial hashes modulo 2**64 are equal for any base."""
    return a if n == 0 else alike(n - 1, a, b) + alike(n - 1, b, a)


def test_lines_made_to_collide_are_told_apart(spark):
    rows = [(i, alike(11, *("ab" if i < 3 else "ba"))) for i in range(6)]
    out = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_dropped for r in out] == [0] * 6
    assert {r.n_dropped for r in dedup_lines(spark.createDataFrame([(i, rows[0][1]) for i in range(6)], "doc_id long, text string")).collect() if r.doc_id < 5} == {1}


def shingles(text: str | None) -> frozenset:
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if x]
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def groups_of(rows, least: int = 85) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            same = len(sets[a] & sets[b])
            if 100 * same >= least * (len(sets[a]) + len(sets[b]) - same):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("block", [None, 8])
def test_near_duplicate_groups(docs, monkeypatch, block):
    rows, df = docs
    if block:
        monkeypatch.setattr("spikesift.llm.near_dups.BLOCK_ITEMS", block)
        monkeypatch.setattr("spikesift.llm.near_dups.BLOCK_SETS", block)
    want = groups_of(rows)
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (i == want[i]) for i, r in got.items())
    assert len(set(want.values())) < len(want) - 20


def test_many_short_texts_in_one_partition(spark):
    rows = [(i, f"word{i // 2}" if i // 2 % 3 else "") for i in range(9000)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    want = {(i, int(t != ""), i - i % 2 if t else i) for i, t in rows}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == want


@pytest.mark.parametrize("operator", [dedup_lines, near_duplicates, remove_repeated_passages])
def test_empty_tables_and_rows_without_id(spark, operator):
    schema = "doc_id long, text string, n_lines string, component long, a int, n int"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "some words that repeat in every document of this table", "x", 1, 2, 3)] * 3
    rows += [(i, rows[0][1], "x", 1, 2, 3) for i in (1, 1, 2, 3, 4, 5, 6)]
    out = operator(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == len(rows)
    assert sum(r.doc_id is None for r in out) == 3
    if operator is dedup_lines:
        assert {r.doc_id for r in out if r.text} == {None, 6}
    elif operator is near_duplicates:
        assert {r.component_id for r in out} == {None, 1}
    else:
        assert {r.doc_id for r in out if r.kept} == {None, 1}


CLASHING = ["_id", "_drop", "_letter", "_text", "_print", "others", "letter", "a", "n"]


@pytest.mark.parametrize("operator", [dedup_lines, remove_repeated_passages, lambda d: identify_language(d, d.selectExpr("doc_id", "text", "'en' AS lang"))], ids=["lines", "passages", "language"])
def test_further_columns_may_have_any_name(spark, operator):
    rows = [(i, f"{'a line that many documents have in common ' * 2}\n{i}") for i in range(8)]
    plain = spark.createDataFrame(rows, "doc_id long, text string")
    more = plain.selectExpr(*[f"doc_id AS {c}" for c in CLASHING[:5]], "*", *[f"doc_id AS {c}" for c in CLASHING[5:]])
    out, want = operator(more), operator(plain)
    assert [c for c in out.columns if c not in CLASHING] == want.columns
    assert sorted(map(str, out.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    assert all(r[c] == r.doc_id for r in out.collect() for c in CLASHING)


def without_repeats(rows) -> dict[int, tuple[int, int, int, bytes]]:
    first: dict[bytes, int] = {}
    for i, t in sorted(rows):
        b = (t or "").encode()
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    out = {}
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        out[i] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("block", [None, 6])
def test_repeated_passages_stay_only_in_the_first_document(spark, docs, monkeypatch, block):
    rows, df = docs
    if block:
        monkeypatch.setattr("spikesift.llm.passages.BLOCK_SNIPPETS", block)
        monkeypatch.setattr("spikesift.llm.passages.SHARD_BYTES", 5000)
    r = random.Random(5)
    nul = ["".join(r.choice("\0ab") for _ in range(r.randint(40, 140))) for _ in range(5)]
    more = [(3000 + i, "".join(r.sample(nul, 2)) + "\0" * r.randint(0, 60)) for i in range(60)]
    out = remove_repeated_passages(df.union(spark.createDataFrame(more, df.schema))).collect()
    want = without_repeats([*rows, *more])
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out} == want
    assert sum(x[1] for x in want.values()) > 10_000
