"""Merkle manifests against trees built by plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spikesift.llm import manifest
from spikesift.llm.manifest import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, hash int, up int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    texts = [None if x is None else str(x) for x in row[:5]]
    return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def root_of(hashes: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """The root of a list of leaves, and the siblings of one of them on the way there."""
    path = []
    while len(hashes) > 1:
        run = hashes[at - at % 8 : at - at % 8 + 8]
        path.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        hashes = [digest("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
        at //= 8
    return hashes[0], path


def expected(rows) -> list[tuple]:
    order = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {lang: sorted((r[0], leaf_of(r)) for r in rows if r[2] == lang) for lang in order}
    subroots = [root_of([h for _, h in leaves[lang]], 0)[0] for lang in order]
    out = []
    for k, lang in enumerate(order):
        for at, (i, leaf) in enumerate(leaves[lang]):
            subroot, path = root_of([h for _, h in leaves[lang]], at)
            root, above = root_of(subroots, k)
            out.append((i, leaf, subroot, root, path + above))
    return sorted(out)


def rows_of(counts: dict, seed: int = 1) -> list[tuple]:
    r = random.Random(seed)
    ids = r.sample(range(10**12), sum(counts.values()))
    langs = [lang for lang, n in counts.items() for _ in range(n)]
    return [(i, r.choice([None, "web", "bücher"]), lang, r.choice([None, 3]), r.choice([None, "", "Some TEXT", "Ünï"]), "x", 1, None) for i, lang in zip(ids, langs, strict=True)]


@pytest.mark.parametrize("few", [2_000, 0], ids=["sent", "shuffled"])
@pytest.mark.parametrize("counts", [{"en": 700, "de": 64, None: 9, "fr": 1, "": 8}, {"en": 65}, {"en": 1}, {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, counts, few):
    monkeypatch.setattr(manifest, "BROADCAST_NODES", few)
    rows = rows_of(counts)
    lower = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    out = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), lower).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in out) == expected(rows)
    changed = {r[0] for r in rows if r[0] % 2 == 0 and r[4] in ("Some TEXT", "Ünï")}
    assert {r.doc_id for r in out if r.folded_root != r.root} == changed


def test_repeated_rows_and_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, None, None, None, "a", "x", 1, None)] * 3 + [(None, None, None, None, None, None, None, None)]
    out = merkle_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 4 and {r.folded_root for r in out} == {r.root for r in out}
    assert len({r.root for r in out}) == 1
