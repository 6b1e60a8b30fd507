"""Embedding links against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from spikesift.llm import vectors
from spikesift.llm.tables import lists
from spikesift.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def made() -> list[tuple]:
    """Random vectors with chains of close ones, exact copies, scaled copies and unusable rows."""
    r = np.random.default_rng(1)
    rows = []
    for i in range(500):
        if i > 40 and r.random() < 0.5:
            base = np.array(rows[r.integers(max(0, i - 60), i)][1])
            v = base * r.choice([1, 1, 3]) + r.normal(0, r.choice([0, 0.1, 0.18]) * np.linalg.norm(base) / 4, 16)
        else:
            v = r.normal(size=16)
        rows.append((i, [float(np.float32(x)) for x in v], int(r.integers(0, 2)), "x"))
    one = rows[0][1]
    odd = [None, [], [0.0] * 16, [*one[:15], None], [*one[:15], float("nan")], [*one[:15], float("inf")], one[:8], one[:8]]
    return [*rows, *((1000 + i, v, 0, None) for i, v in enumerate(odd)), (2000, one, None, None)]


@pytest.mark.parametrize(("cell", "block"), [(1000, 2000), (10, 2000), (100, 20)])
def test_all_links_are_found(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rows = made()
    ok = [(i, np.array(v), k) for i, v, k, _ in rows if v and k is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i, *_ in rows}
    for i, a, k in ok:
        for j, b, m in ok:
            if i != j and k == m and len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.98:
                links[i].add(j)
    reach = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if (x := todo.pop()) not in reach:
                reach[x] = i
                todo += links[x]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (len(links[i]), reach[i], reach[i] == i) for i in links}
    assert sum(map(len, links.values())) > 200


def test_copies_stay_few_in_many_dimensions():
    x = np.random.default_rng(2).normal(size=(20_000, 64))
    ids = pa.array(range(len(x)))
    rows = pa.record_batch({"item": ids, "copies": ids, "kind": ids, "embedding": lists(x.ravel(), np.arange(len(x) + 1) * 64)})
    pivots = min(vectors.MOST_PIVOTS, 1 + len(x) // vectors.CELL_ROWS)
    assert sum(b.num_rows for b in vectors._cells(iter([rows]), list(x[:pivots]), 0.2)) < 5 * len(x)


def test_empty_table_and_rows_without_id(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    out = near_vectors(spark.createDataFrame([(None, [1.0], 1, None)] * 2 + [(1, [1.0], 1, None)], SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in out) == [("1", 0, "1", True), *[("None", 0, "None", True)] * 2]
