"""Byte-level token ids against the tokenizer library, and prefixes that grow and change."""

from __future__ import annotations

import random

import pytest
import tiktoken

from spikesift.llm.byte_tokens import Prefixes, coder, encode_bytes, ranks_path
from tests.llm.test_dedup import corpus

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder(ranks_path(None)).vocabulary.ranks, special_tokens={})


def test_ids_equal_the_librarys(spark, library):
    r = random.Random(4)
    odd = ["a'", "'s", " 's", "x's's", "\n's  'll", "it'll  go ", "=-" * 400, "ab" * 700 + " " * 500 + "x", "<|endoftext|>", "\x1c\x85​ ½²"]
    odd += ["".join(r.choice("ab's tredvlm '  \n\t12!?é漢🙂") for _ in range(r.randint(0, 60))) for _ in range(2000)]
    rows = [*corpus(), *((5000 + i, t) for i, t in enumerate(odd)), (None, "a b"), (1, "twice"), (1, "twice")]
    df = spark.createDataFrame([(i, t, "old", None) for i, t in rows], "doc_id long, text string, ids string, decoded int")
    out = encode_bytes(df, decode=True).collect()
    want = [(str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in out) == sorted(want)
    assert encode_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_appends_and_edits_give_the_ids_of_the_whole(library):
    v, r = coder(ranks_path(None)).vocabulary, random.Random(5)
    letters = lambda n: "".join(r.choice("thernd") for _ in range(n)).encode()
    p = Prefixes(v, letters(600))
    for _ in range(60):
        if r.random() < 0.3:
            p.append(letters(r.randint(0, 20)))
        else:
            i = r.randrange(len(p.data))
            p.edit(i, min(len(p.data), i + r.randint(0, 5)), letters(r.randint(0, 5)))
        assert p.ids() == library.encode_ordinary(p.data.decode())
