"""Token ids of a byte-level vocabulary of ranks, by the last token of every prefix.

Encoding by ranks merges the pair of neighbours with the lowest rank, again and again. However the merges go,
each prefix of a string has one last token: the only one that fits the prefix before it, with no merge
that would cross between the two. So the last tokens of all prefixes follow from one another in one pass, and
the ids of the whole string are read off backwards. A longer string keeps the last tokens it has, and after an
edit only those are found anew until the old ones fit again.

Texts are first cut into pieces, as the vocabulary's pattern has it; distinct pieces of a block go through
the pass together, and each Python worker keeps the ids of short pieces for later documents.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm import tokens
from spikesift.llm.tables import corpus_table, lists, wider
from spikesift.llm.text import Block, blocks
from spikesift.llm.tokens import Coder, _spread

RANKS = "byte_bpe_50k.tiktoken"
LETTER, DIGIT, WHITE = 1, 2, 3
LONG = 256
MARKS = 1 << 21
NONE = np.int64(2**40)


class Vocabulary:
    """Tokens by rank, the two parts that each was merged from, and a tree of all their beginnings."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.size = np.array([len(t) for t in self.tokens])
        self.longest = int(self.size.max())
        nodes = {b"": 0} | {bytes([i]): i + 1 for i in range(256)}
        for token in ranks:
            for i in range(1, len(token) + 1):
                nodes.setdefault(token[:i], len(nodes))
        edges = np.array([nodes[t[:-1]] * 256 + t[-1] for t in nodes if t])
        order = np.argsort(edges)
        self.edges, self.below = edges[order], np.arange(1, len(nodes))[order]
        # The first two steps from the top need no search.
        self.near = np.zeros(257 * 256, np.int64)
        close = self.edges < self.near.size
        self.near[self.edges[close]] = self.below[close]
        self.token_at = np.array([ranks.get(t, -1) for t in nodes])
        self._split()

    def _split(self) -> None:
        """Finds the last merge of every token, from short tokens to long ones, as each depends on its parts' merges."""
        n = len(self.tokens)
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.made = np.where(self.size > 1, np.arange(n), -1)
        self.pairs, self.merged = np.zeros(1, np.int64) - 1, np.zeros(1, np.int64) + NONE
        self.marks = np.zeros(MARKS, bool)
        cuts = [(r, a, b) for t, r in self.ranks.items() for i in range(1, len(t)) if (a := self.ranks.get(t[:i])) is not None and (b := self.ranks.get(t[i:])) is not None]
        whole, a, b = np.array(cuts or np.zeros((0, 3)), np.int64).T
        early = np.maximum(self.made[a], self.made[b]) < whole
        whole, a, b = whole[early], a[early], b[early]
        for size in np.unique(self.size[whole]):
            at = np.flatnonzero(self.size[whole] == size)
            at = at[self.fits(a[at], b[at], whole[at])]
            self.left[whole[at]], self.right[whole[at]] = a[at], b[at]
            pairs, merged = np.append(self.pairs, a[at] * n + b[at]), np.append(self.merged, whole[at])
            order = np.argsort(pairs)
            self.pairs, self.merged = pairs[order], merged[order]
            self.marks[pairs % MARKS] = True

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that two neighbours merge to, or NONE."""
        pair = a * len(self.tokens) + b
        out = np.full(pair.size, NONE)
        some = np.flatnonzero(self.marks[pair % MARKS])
        at = np.minimum(np.searchsorted(self.pairs, pair[some]), self.pairs.size - 1)
        out[some] = np.where(self.pairs[at] == pair[some], self.merged[at], NONE)
        return out

    def fits(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int = NONE) -> np.ndarray:
        """Whether token b stays as it is after token a: no pair of their inner parts ever merges across.

        Goes back in time: the token made later is taken apart, and what then touches must not have merged
        before. Of equal pairs the left one merges first.
        """
        out = np.ones(a.size, bool)
        at, limit = np.arange(a.size), np.broadcast_to(np.int64(limit), a.shape)
        while at.size:
            cross = self.merge(a, b) < limit
            out[at[cross]] = False
            made_a, made_b = self.made[a], self.made[b]
            undo = made_a > made_b
            more = np.flatnonzero(~cross & (np.maximum(made_a, made_b) >= 0))
            a, b, undo, at = a[more], b[more], undo[more], at[more]
            limit = np.where(undo, a, b + 1)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return out

    def step(self, node: np.ndarray, byte: np.ndarray, near: bool) -> np.ndarray:
        """The node one byte on, or 0 if no token begins like that; ``near`` for nodes of one byte or none."""
        edge = node * 256 + byte
        if near:
            return self.near[edge]
        at = np.minimum(np.searchsorted(self.edges, edge), self.edges.size - 1)
        return np.where(self.edges[at] == edge, self.below[at], 0)

    def last_tokens(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last token of every prefix of many strings at once, flat, and where each string's begin.

        ``sizes`` must not rise from one string to the next.
        """
        base = np.cumsum(sizes) - sizes
        last = np.full(int(sizes.sum()), -1, np.int64)
        for i in range(int(sizes[0]) if sizes.size else 0):
            on = np.arange(np.searchsorted(-sizes, -i))
            before = last[base[on] + i - 1] if i else None
            node = np.zeros(on.size, np.int64)
            for k in range(i, i + self.longest):
                inside = np.searchsorted(-sizes[on], -k)
                on, node = on[:inside], node[:inside]
                node = self.step(node, data[starts[on] + k], k < i + 2)
                alive = node > 0
                on, node = on[alive], node[alive]
                if i:
                    before = before[:inside][alive]
                if not on.size:
                    break
                token = self.token_at[node]
                open_ = np.flatnonzero((token >= 0) & (last[base[on] + k] < 0))
                if i:
                    open_ = open_[self.fits(before[open_], token[open_])]
                last[base[on[open_]] + k] = token[open_]
        return last, base

    @functools.cached_property
    def tree(self) -> dict[int, int]:
        return dict(zip(self.edges.tolist(), self.below.tolist(), strict=True))


class Prefixes:
    """One string of bytes with the last token of each of its prefixes, to be lengthened or edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.edit(0, 0, data)

    def append(self, more: bytes) -> None:
        self.edit(len(self.data), len(self.data), more)

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Puts ``new`` in the place of the bytes from start to end.

        A last token depends on those of the ``longest`` bytes before it and on the bytes that it spans. So
        once that many in a row are as they were, all later ones are too.
        """
        v, old, shift = self.vocabulary, self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        last = old[:start] + [-1] * (len(self.data) - start)
        same = 0
        for i in range(max(0, start - v.longest), len(self.data)):
            if i > start + len(new):
                same = same + 1 if last[i - 1] == old[i - 1 - shift] else 0
                if same > v.longest:
                    # Bytes up to here are settled; tokens found further on agree with the old ones.
                    last[i:] = old[i - shift :]
                    break
            node = 0
            for k in range(i, len(self.data)):
                node = v.tree.get(node * 256 + self.data[k], 0)
                if not node:
                    break
                token = int(v.token_at[node])
                if token >= 0 and last[k] < 0 and (i == 0 or self._fits(last[i - 1], token)):
                    last[k] = token
        self.last = last

    @functools.cached_property
    def _fits(self):
        """Tokens that follow one another repeat within a long string, so answers are kept."""
        return functools.lru_cache(1 << 16)(lambda a, b: bool(self.vocabulary.fits(np.array([a]), np.array([b]))[0]))

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


@functools.cache
def classes() -> np.ndarray:
    """Letters, digits and white space among all code points, as the tokenizer library's own patterns see them."""
    out = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (WHITE, r"\s")):
        found = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        out[np.frombuffer(bytes(found.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    return out


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every match of the split pattern, and each row's offsets into them.

    A piece is a run of letters, of digits or of other characters, with a space before it if there is one;
    or white space, the last of which is a piece of its own before other text; or one of the endings
    's 't 're 've 'm 'll 'd where a piece would begin.
    """
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    where = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), block.data.size)
    rows = np.searchsorted(where, block.offsets)
    n = points.size
    kind = classes()[points]
    first = np.zeros(n + 4, bool)
    first[rows] = True
    first[n:] = True
    begin = first.copy()
    begin[1:n] |= (kind[1:] != kind[:-1]) & (points[:-1] != 32) | (kind[1:] != WHITE) & (kind[:-1] == WHITE) & (points[:-1] != 32)
    white = kind == WHITE
    begin[1:n] |= white[1:] & ~white[:-1]
    begin[: n - 1] |= white[:-1] & ~white[1:] & ~first[1:n]
    mark = np.flatnonzero((points == ord("'")) & begin[:n])
    after = np.append(points, np.zeros(4, np.uint32))
    one, two = after[mark + 1], after[mark + 2]
    inside = ~first[mark + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = inside & ~first[mark + 2] & ((np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
    begin[mark[short | long] + 1] = False
    begin[mark[short] + 2] = True
    begin[mark[long] + 3] = True
    starts = np.flatnonzero(begin[:n])
    return where[starts], where[np.append(starts[1:], n)[: starts.size]], np.searchsorted(starts, rows)


class ByteCoder(Coder):
    """Encodes pieces of text by the last tokens of their prefixes, and keeps the ids of short ones."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.names = pa.array(self.vocabulary.tokens, pa.binary())
        self.keys = np.zeros(tokens.SLOTS, np.uint64)
        self.counts = np.zeros(tokens.SLOTS, np.uint8)
        self.ids = np.zeros((tokens.SLOTS, tokens.WIDTH), np.int32)

    def chunks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return pieces(block)

    def _run(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the pieces and their number in each."""
        v = self.vocabulary
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        order = order[np.searchsorted(-sizes[order], -LONG) :]
        last, base = v.last_tokens(block.data, starts[order], sizes[order])
        where, place, found = order, sizes[order].copy(), []
        while where.size:
            token = last[base + place - 1]
            place = place - v.size[token]
            found.append((where, place + starts[where], token))
            more = place > 0
            where, base, place = where[more], base[more], place[more]
        for i in np.flatnonzero(sizes > LONG):
            ids = np.array(Prefixes(v, block.data[starts[i] : ends[i]].tobytes()).ids())
            found.append((np.full(ids.size, i), starts[i] + np.cumsum(v.size[ids]) - v.size[ids], ids))
        if not found:
            return np.zeros(0, np.int32), np.zeros(starts.size, np.int64)
        piece, at, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        return ids[np.lexsort((at, piece))].astype(np.int32), np.bincount(piece, minlength=starts.size)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that the ids of each row stand for."""
        at = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy())])
        parts = self.names.take(ids.flatten())
        if not len(parts):
            return pa.array([b""] * len(ids), pa.binary())
        _, where, data = parts.buffers()
        where = np.frombuffer(where, np.int32)[: len(parts) + 1][at]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(where.tobytes()), data])


@functools.cache
def coder(path: str) -> ByteCoder:
    """One coder per Python worker, so that its table serves all of the worker's tasks."""
    return ByteCoder(path)


def ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode_bytes(docs: DataFrame, path: str | None = None, decode: bool = False) -> DataFrame:
    """Adds ``ids``, the byte-level token ids of ``text``, to the columns of ``docs``; drops ``text``.

    ``path`` names a file of ranks, a token in base64 and its rank per line, that every executor can read; by
    default the one in the folder TOKENIZER_DIR. A null or empty text has no ids. With ``decode``, the column
    ``decoded`` holds the bytes that the ids stand for. Columns of these names are replaced; all others, null
    or not, and repeated rows are kept as they are.
    """
    path = ranks_path(path)
    more = ["ids", "decoded"] if decode else ["ids"]
    docs = docs.drop(*more)
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in blocks(rows["text"]):
                part = rows.slice(block.first, block.rows)
                ids = lists(*coder(path).encode(block))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), ids, *([coder(path).decode(ids)] if decode else [])], names=[*names, *more])

    return docs.mapInArrow(run, wider(docs.select(*names), "ids array<int>" + ", decoded binary" * decode))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its number of byte-level tokens, and digests of its ids and of the bytes they stand for."""
    out = encode_bytes(corpus_table(spark, folder, "documents").select("doc_id", "text"), decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
