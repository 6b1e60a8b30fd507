"""Token ids and decoded texts against the tokenizer itself."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from spikesift.llm import tokens
from spikesift.llm.tokens import decode_ids, encode_texts, tokenizer_path
from tests.llm.test_dedup import alike, corpus

ODD = ["don't  We'LL it's", "a\0b \0 \0\0", "<|endoftext|> x<|startoftext|>y", "é ̈ x", "漢字かな🙂🙂 ½ ²", " a b\x1c c", "1234 5.6,7", "</w> a</w>", "İSTANBUL ẞ Ǆ", f"{alike(11, *'ab')} {alike(11, *'ba')}"]


@pytest.mark.parametrize("slots", [1 << 20, 16])
def test_ids_and_texts_equal_the_tokenizers(spark, monkeypatch, slots):
    rows = corpus() + [(2000 + i, t) for i, t in enumerate(ODD)]
    if slots == 16:  # nearly every chunk loses its place, in this process only
        monkeypatch.setattr(tokens, "SLOTS", slots)
        c = tokens.Coder(tokenizer_path(None))
        import pyarrow as pa

        got = {}
        for _ in range(2):
            for block in tokens.blocks(pa.array([t for _, t in rows])):
                ids, at = c.encode(block)
                got |= {rows[block.first + r][0]: ids[at[r] : at[r + 1]].tolist() for r in range(block.rows)}
        texts = None
    else:
        df = spark.createDataFrame([(i, t, "old", None) for i, t in rows], "doc_id long, text string, ids string, decoded int")
        out = decode_ids(encode_texts(df)).collect()
        got, texts = {r.doc_id: r.ids for r in out}, {r.doc_id: r.decoded for r in out}
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: t.encode(x or "", add_special_tokens=False).ids for i, x in rows}
    assert got == want
    if texts:
        assert texts == {i: t.decode(x, skip_special_tokens=False) for i, x in want.items()}


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert encode_texts(spark.createDataFrame([], schema)).count() == 0
    out = decode_ids(encode_texts(spark.createDataFrame([(None, "A b"), (1, None), (1, None)], schema))).collect()
    assert sorted((str(r.doc_id), len(r.ids), r.decoded) for r in out) == [("1", 0, ""), ("1", 0, ""), ("None", 2, "a</w> b</w>")]


def test_decoding_with_the_ids_gives_the_same(spark):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate([*ODD, None, "", " \n"])], "doc_id long, text string, decoded string")
    once = encode_texts(df, decode=True)
    assert once.columns == ["doc_id", "ids", "decoded"]
    assert sorted(once.collect()) == sorted(decode_ids(encode_texts(df)).select(*once.columns).collect())
