"""Packing: every token once and in order, no gaps, and nearly as few sequences as there can be."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spikesift.llm import packing
from spikesift.llm.packing import pack_documents, plan
from tests.llm.test_dedup import corpus


def filled(counts: dict[int, int], capacity: int) -> list[int]:
    """The tokens in each sequence of a plan, after checking that its pieces lie side by side."""
    rows = plan(counts, capacity)
    spans = defaultdict(list)
    for length, n in counts.items():
        own = rows[rows[:, 0] == length]
        for k in range(n):
            _, first, sequence, each, offset = own[np.searchsorted(own[:, 1], k, "right") - 1]
            spans[int(sequence + (k - first) // each)].append((int(offset + (k - first) % each * length), length))
    for s in spans.values():
        end = 0
        for at, length in sorted(s):
            assert at == end
            end += length
        assert end <= capacity
    return [sum(x for _, x in s) for s in spans.values()]


@pytest.mark.parametrize("seed", range(30))
def test_plan(seed):
    r = random.Random(seed)
    capacity = r.choice([10, 64, 300])
    counts = Counter(min(capacity, int(r.expovariate(r.choice([3, 6, 20]) / capacity)) + 1) for _ in range(r.randint(1, 600)))
    used = filled(counts, capacity)
    least = max(-(-sum(k * n for k, n in counts.items()) // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
    assert len(used) <= 1.23 * least + 1


def test_pairs_of_large_items_and_gaps():
    assert sorted(filled({60: 3, 40: 3, 10: 2}, 100)) == [20, 100, 100, 100]
    assert sorted(filled({50: 5}, 100)) == [50, 100, 100]
    assert filled({}, 100) == []
    assert filled({1: 250}, 100) == [100, 100, 50]


@pytest.mark.parametrize("bucket", [20_000, 3])
def test_documents(spark, monkeypatch, bucket):
    monkeypatch.setattr(packing, "BUCKET_PIECES", bucket)
    rows = [*corpus(), (None, "no id"), (None, "no id"), (1, "again")]
    df = spark.createDataFrame([(*x, 0, "x") for x in rows], "doc_id long, text string, length int, piece string").repartition(4)
    out = pack_documents(df, 64).collect()
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, x in rows:
        ids = [*t.encode(x or "", add_special_tokens=False).ids, 0]
        want += [(str(i), k // 64, k, len(ids[k : k + 64]), zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())) for k in range(0, len(ids), 64)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in out) == sorted(want)
    ends = defaultdict(int)
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
