"""Token ids of whole corpora from a public tokenizer file, equal to the tokenizer's own.

Running the tokenizer on every text costs more than all other steps of a pipeline together, and most of
that work repeats. So texts are cut into chunks where a rolling hash of the last bytes says so: the same
passage is cut in the same places wherever it stands. A cut may fall inside a word; such a join is
repaired by encoding the whole word again, from white space to white space, where ids agree with those of
the whole text since no token crosses white space. Each distinct chunk of a block is encoded once, and a
fixed-size table per Python worker keeps chunks for later documents.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spikesift.llm.tables import corpus_table, lists, wider
from spikesift.llm.text import Block, U, blocks

SLOTS = 1 << 20
WIDTH = 8
CUT = 1 << 31
TOKENIZER = "word_bpe_49k.json"


class Coder:
    """Encodes chunks of text, keeping up to SLOTS of them; a newer chunk takes the place of an older one.

    The tokenizer must drop white space, so that the ids of two words are those of either one in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = lambda texts: [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        both, (a,), mark = self.plain(["a\n\n a", "a", "\0"])
        if both != [a, a] or len(mark) != 1:
            raise ValueError("the tokenizer doesn't treat words on their own")
        self.mark = mark[0]
        self.keys = np.zeros(SLOTS, np.uint64)
        self.counts = np.zeros(SLOTS, np.uint8)
        self.ids = np.zeros((SLOTS, WIDTH), np.int32)

    def chunks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of the repaired chunks, and row offsets into them: runs of words that no cut touches, and the words cut."""
        starts, ends, at = block.words()
        if not starts.size:
            return starts, ends, at
        h = block.data.astype(np.uint32)
        rolling = h * np.uint32(0x9E3779B1)
        for k, m in enumerate((0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F), 1):
            rolling[k:] += h[:-k] * np.uint32(m)
        cuts = np.zeros(h.size + 1, np.int32)
        np.cumsum(rolling * np.uint32(0x165667B1) < CUT, out=cuts[1:])
        inside = cuts[ends] > cuts[starts]
        new = np.ones(starts.size, bool)
        new[1:] = inside[1:] | inside[:-1] | (cuts[starts[1:]] > cuts[ends[:-1]])
        new[at[:-1][at[:-1] < starts.size]] = True
        first = np.flatnonzero(new)
        return starts[first], ends[np.append(first[1:], starts.size) - 1], np.searchsorted(first, at)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of a block, and the row offsets into them."""
        starts, ends, at = self.chunks(block)
        keys, first, which = np.unique(block.hashes(starts, ends, fold=False), return_index=True, return_inverse=True)
        slot = (keys & U(SLOTS - 1)).astype(np.int64)
        known = (self.keys[slot] == keys) & (self.counts[slot] > 0)
        counts = np.where(known, self.counts[slot], 0).astype(np.int64)
        new = np.flatnonzero(~known)
        flat, lengths = self._run(block, starts[first[new]], ends[first[new]])
        counts[new] = lengths
        to = np.concatenate([[0], np.cumsum(counts)])
        pool = np.empty(to[-1], np.int32)
        old = np.flatnonzero(known)
        for k in range(WIDTH):
            has = old[counts[old] > k]
            pool[to[has] + k] = self.ids[slot[has], k]
        pool[_spread(to[new], lengths)] = flat
        begin = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        short = np.flatnonzero((lengths <= WIDTH) & (lengths > 0))
        # Of two new chunks with one slot the last is kept, in every column.
        short = short[np.unique(slot[new[short]][::-1], return_index=True)[1] * -1 + short.size - 1] if short.size else short
        at_slot = slot[new[short]]
        self.keys[at_slot], self.counts[at_slot] = keys[new[short]], lengths[short]
        for k in range(WIDTH):
            has = lengths[short] > k
            self.ids[at_slot[has], k] = flat[begin[short[has]] + k]
        ids = pool[_spread(to[which], counts[which])]
        return ids, np.concatenate([[0], np.cumsum(counts[which])])[at]

    def _run(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs the tokenizer on spans, many to a call with a mark between them; returns flat ids and their number per span."""
        raw = block.data.tobytes()
        texts = [raw[i:j].decode() for i, j in zip(starts, ends, strict=True)]
        odd = [i for i, t in enumerate(texts) if "\0" in t]
        alone = dict(zip(odd, self.plain([texts[i] for i in odd]), strict=True))
        for i in odd:
            texts[i] = ""
        joined = self.plain([" \0 ".join([*texts[i : i + 256], ""]) for i in range(0, len(texts), 256)])
        flat = np.array([x for ids in joined for x in ids], np.int32)
        marks = np.flatnonzero(flat == self.mark)
        lengths = np.diff(marks, prepend=-1) - 1
        flat = np.delete(flat, marks)
        for i, ids in sorted(alone.items()):
            flat = np.insert(flat, lengths[:i].sum(), ids)
            lengths[i] = len(ids)
        return flat, lengths


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if ends.size else 0) + np.repeat(starts - ends + lengths, lengths)


@functools.cache
def coder(path: str) -> Coder:
    """One coder per Python worker, so that its table serves all of the worker's tasks."""
    return Coder(path)


@functools.cache
def _names(path: str) -> pa.Array:
    """Each id's token followed by a space."""
    t = coder(path).tokenizer
    return pa.array([f"{t.id_to_token(i) or ''} " for i in range(max(t.get_vocab().values()) + 1)])


def tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode_texts(docs: DataFrame, path: str | None = None, decode: bool = False) -> DataFrame:
    """Adds ``ids``, the token ids of ``text`` without special tokens, to the columns of ``docs``; drops ``text``.

    ``path`` names the tokenizer's file, which every executor can read; by default the word-level
    vocabulary in the folder TOKENIZER_DIR. A null, empty or blank text has no ids. An ``ids`` column of
    ``docs`` is replaced; all other columns, null or not, and repeated rows are kept as they are. ``decode``
    also adds ``decoded``, as ``decode_ids`` does, in the same Python workers: a second set of them would
    take as much memory again.
    """
    path = tokenizer_path(path)
    more = ["ids", "decoded"] if decode else ["ids"]
    docs = docs.drop(*more)
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in blocks(rows["text"]):
                part = rows.slice(block.first, block.rows)
                ids = lists(*coder(path).encode(block))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), ids, *([decoded(ids, path)] if decode else [])], names=[*names, *more])

    return docs.mapInArrow(run, wider(docs.select(*names), "ids array<int>" + ", decoded string" * decode))


def decode_ids(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text that the tokenizer makes of ``ids``, special tokens included.

    Null or no ids give an empty text. A ``decoded`` column of ``tokens`` is replaced.
    """
    path = tokenizer_path(path)
    tokens = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded(rows["ids"], path)], names=[*rows.schema.names, "decoded"])

    return tokens.mapInArrow(run, wider(tokens, "decoded string"))


def decoded(ids: pa.Array, path: str) -> pa.Array:
    """Texts of a list column of ids: the tokens joined by one space, or the tokenizer's own decoder's work if it has one."""
    t = coder(path).tokenizer
    if t.decoder is not None:
        return pa.array(t.decode_batch([x or [] for x in ids.to_pylist()], skip_special_tokens=False), pa.string())
    return joined(ids, _names(path))


def joined(ids: pa.Array, names: pa.Array) -> pa.Array:
    """Joins ``names[id]`` of each list; every name ends in a space, and the last one's is left out."""
    at = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy())])
    words = names.take(ids.flatten())
    _, where, data = words.buffers()
    where = np.frombuffer(where, np.int32)[: len(words) + 1][at] if len(words) else at * 0
    raw = memoryview(data or b"")
    return pa.array([str(raw[i : max(i, j - 1)], "utf-8") for i, j in zip(where[:-1], where[1:], strict=True)], pa.string())


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its number of tokens, and digests of its ids and of the text they decode to."""
    tokens = encode_texts(corpus_table(spark, folder, "documents").select("doc_id", "text"), decode=True)
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))
