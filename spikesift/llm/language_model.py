"""Scores texts with a log-bilinear neural language model trained on the corpus itself.

The model works on two levels. It predicts the class of the next word from the embeddings of the two words before
it, and then the word within its class. The most frequent words are classes of their own; the others share
classes by their ending. There, each word that occurs often enough has an embedding of its own, which shifts its
chance by the word before, so the model grows with the vocabulary; a rarer word's chance follows its count.

Training uses noise-contrastive estimation: true words against words drawn by frequency. A first model of the classes
from a small sample starts one pass per task over the training texts, and Spark averages the tasks' parameters row by
row. The embeddings within classes need only the counts of which class each word followed: Spark adds these up, and
each word is then fitted by itself, against the noise words to expect. Afterwards matrix products over all context classes give the exact normalising sums of both levels, so
scores are log-probabilities.

Counts of the most frequent words travel with the code; those of the long tail are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.classify import fold
from spikesift.llm.tables import batch, corpus_table, in_groups, lists
from spikesift.llm.text import Block, U, blocks, mix
from spikesift.session import staged

CLASSES = 512
ENDINGS = 128
WIDTH = 24
HEAD_WORDS = 1 << 18
FLUSH_WORDS = 1 << 21
FIRST_TEXTS = 400
FIRST_CHARS = 20_000
OWN_COUNT = 50
NOISE = 64
WORD_NOISE = 8
WORD_STEPS = 5
WORD_PENALTY = 1.0
WORD_BLOCK = 256
STEP_TOKENS = 1024
SMOOTH = 0.1
END = np.uint64(0x5D1B0E4C9A3F7721)
PARAMETERS = "row long, seen long, values array<float>"
SCORES = "doc_id long, print long, word long, n long, texts long, tokens long, known long, base double, model double"


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, an end after each text, and the row offsets into them."""
    starts, ends, at = block.words()
    tail = block.hashes(np.maximum(starts, ends - 2), ends) % U(ENDINGS)
    words = np.insert(block.hashes(starts, ends), at[1:], END)
    return words, np.insert(tail.astype(np.int64), at[1:], 0), at + np.arange(at.size)


def row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Adds up the values that go to each of n rows."""
    width = values.shape[1]
    return np.bincount((rows[:, None] * width + np.arange(width)).ravel(), values.ravel(), n * width).reshape(n, width)


class Model:
    """Two context tables, one output table and biases, in one flat array of parameters."""

    def __init__(self, frequency: np.ndarray, flat: np.ndarray | None = None):
        self.n = len(frequency)
        self.noise = frequency / frequency.sum()
        if flat is None:
            flat = np.random.default_rng(6).normal(0, 0.1, self.n * (3 * WIDTH + 1)).astype(np.float32)
            flat[-self.n :] = np.log(self.noise)
        self.flat = flat.astype(np.float32)
        *tables, self.bias = np.split(self.flat, np.arange(1, 4) * self.n * WIDTH)
        self.far, self.near, self.out = (t.reshape(self.n, WIDTH) for t in tables)
        self.past = [np.full(p.shape, 1e-4, np.float32) for p in (self.far, self.near, self.out, self.bias)]

    def learn(self, far: np.ndarray, near: np.ndarray, word: np.ndarray, rng: np.random.Generator, rate: float) -> None:
        """One pass of noise-contrastive steps: each step shares its noise words among its tokens."""
        level = np.log(NOISE * self.noise).astype(np.float32)
        order = rng.permutation(word.size)
        for i in range(0, word.size, STEP_TOKENS):
            a, b, w = (x[order[i : i + STEP_TOKENS]] for x in (far, near, word))
            noise = rng.choice(self.n, NOISE, p=self.noise)
            context = self.far[a] + self.near[b]
            true = 1 / (1 + np.exp(-((context * self.out[w]).sum(1) + self.bias[w] - level[w]))) - 1
            false = 1 / (1 + np.exp(-(context @ self.out[noise].T + self.bias[noise] - level[noise])))
            pull = true[:, None] * self.out[w] + false @ self.out[noise]
            grads = [np.zeros_like(p) for p in (self.far, self.near, self.out, self.bias)]
            grads[0] += row_sums(a, pull, self.n)
            grads[1] += row_sums(b, pull, self.n)
            grads[2] += row_sums(np.append(w, noise), np.concatenate([true[:, None] * context, false.T @ context]), self.n)
            grads[3] += np.bincount(np.append(w, noise), np.append(true, false.sum(0)), self.n)
            for p, g, past in zip((self.far, self.near, self.out, self.bias), grads, self.past, strict=True):
                past += (g / w.size) ** 2
                p -= rate * (g / w.size) / np.sqrt(past)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each word after each far and each near context class, and the log of the sum for each pair."""
        far, near = self.far @ self.out.T, self.near @ self.out.T + self.bias
        sums = np.stack([np.log(np.exp(row + near).sum(1)) for row in far])
        return far, near, sums


class Vocabulary:
    """The frequent words' counts and classes, and the totals of the whole training corpus.

    Words with embeddings of their own within shared classes, ``members``, are numbered class by class.
    """

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
        self.total, self.types = total["n"] or 0, total["v"]
        head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).select("word", "tail", "n").toArrow()
        words, tails, n = head["word"].to_numpy().view(np.uint64), head["tail"].to_numpy(), head["n"].to_numpy()
        own = np.zeros(len(n), np.int64) - 1
        # The end of a text is always a class of its own, 0.
        frequent = np.flatnonzero(words != END)[: CLASSES - ENDINGS - 1]
        own[frequent] = np.arange(frequent.size) + 1
        own[words == END] = 0

        frequency, mass = np.zeros(CLASSES), np.zeros(ENDINGS)
        for r in counts.where(F.col("word") != int(END.view(np.int64))).groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
            frequency[CLASSES - ENDINGS + r["tail"]], mass[r["tail"]] = r["n"], r["n"] + SMOOTH * r["v"]
        frequency[own[own >= 0]] = n[own >= 0]
        np.subtract.at(frequency, CLASSES - ENDINGS + tails[frequent], n[frequent])
        np.subtract.at(mass, tails[frequent], n[frequent] + SMOOTH)
        self.frequency = np.maximum(frequency, 0) + SMOOTH

        member = np.flatnonzero((own < 0) & (n >= OWN_COUNT))
        member = member[np.argsort(tails[member], kind="stable")]
        self.member_tails, self.member_counts = tails[member], n[member]
        np.subtract.at(mass, tails[member], n[member] + SMOOTH)
        self.rest = np.maximum(mass, 0) + SMOOTH  # an unknown word has a share in each
        place = np.zeros(len(n), np.int64) - 1
        place[member] = np.arange(member.size)
        order = np.argsort(words)
        self.words, self.counts, self.own, self.place = words[order], n[order], own[order], place[order]

    def look_up(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (-1 outside the head), class and number among the members (or -1) of each token."""
        shared = np.where(words == END, 0, CLASSES - ENDINGS + tails)
        if not self.words.size:
            return np.full(words.size, -1), shared, np.full(words.size, -1)
        unique, which = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, unique), self.words.size - 1)
        known = self.words[at] == unique
        count, own, place = (np.where(known, x[at], -1)[which] for x in (self.counts, self.own, self.place))
        return count, np.where(own >= 0, own, shared), place


class Members:
    """Embeddings of the words within shared classes: each shifts its word's chance by the word before.

    What describes the word before stays fixed, so the embedding of a word doesn't depend on those of others.
    """

    def __init__(self, vocabulary: Vocabulary, near: np.ndarray, words: np.ndarray | None = None):
        self.counts, self.rest = vocabulary.member_counts, vocabulary.rest
        self.before = context_rows(near)
        self.words = np.zeros((self.counts.size, WIDTH + 1), np.float32) if words is None else words
        self.starts = np.searchsorted(vocabulary.member_tails, np.arange(ENDINGS + 1))

    def sums(self) -> np.ndarray:
        """Log of the normalising sum of each shared class after each context class."""
        out = np.tile(self.rest, (len(self.before), 1))
        some = np.flatnonzero(np.diff(self.starts))
        for i in range(0, len(self.before), 16) if some.size else ():
            weights = np.exp(self.before[i : i + 16] @ self.words.T) * (self.counts + SMOOTH)
            out[i : i + 16, some] += np.add.reduceat(weights, self.starts[some], axis=1)
        return np.log10(out)


def context_rows(near: np.ndarray) -> np.ndarray:
    """What describes each class as the one before a word: its embedding at length one, and a constant."""
    scale = np.sqrt((near**2).sum(1, keepdims=True)) + 1e-6
    return np.concatenate([near / scale, np.ones((len(near), 1), np.float32)], axis=1).astype(np.float32)


def fit_words(true: np.ndarray, noise: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Embeddings of words from how often each followed every context class, and how often chance would put it there.

    Newton steps on the noise-contrastive objective, in which noise words count by their expected number instead
    of being drawn. The penalty keeps the embeddings of rare words short.
    """
    width = before.shape[1]
    words = np.zeros((len(true), width), np.float32)
    squares = (before[:, :, None] * before[:, None, :]).reshape(len(before), -1)
    both = true + WORD_NOISE * noise
    for _ in range(WORD_STEPS):
        chance = 1 / (1 + WORD_NOISE * np.exp(-(words @ before.T)))
        slope = (true - both * chance) @ before - WORD_PENALTY * words
        bend = ((both * chance * (1 - chance)) @ squares).reshape(-1, width, width) + WORD_PENALTY * np.eye(width, dtype=np.float32)
        step = np.linalg.solve(bend, slope[:, :, None])[:, :, 0]
        # Far from the optimum, a whole step could lead past it.
        words += step * np.minimum(1, 3 / (np.sqrt((step**2).sum(1, keepdims=True)) + 1e-6))
    return words


def contexts(classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one tokens before each; before a text there are only ends."""
    near, far = np.zeros_like(classes), np.zeros_like(classes)
    near[1:], far[2:] = classes[:-1], classes[:-2]
    starts = at[:-1]
    near[starts] = far[starts] = 0
    far[np.minimum(starts + 1, classes.size - 1)] = 0
    return far, near


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under the model and under plain word counts.

    ``training`` says which rows of ``docs`` (doc_id, text) to learn from. Returns per row: ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (smoothed word counts) and ``score`` (the model). A null text is an empty one: an end alone. Rows that
    repeat are scored once each; rows without doc_id are scored too and learned from if ``training`` holds.
    """
    known = docs.where(F.coalesce(training, F.lit(False))).select("text")
    counts = known.mapInArrow(_counted, "word long, tail long, n long").groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))
    counts = staged(counts, "word-counts")
    vocabulary = Vocabulary(counts)
    model, near = _trained(known, vocabulary)
    members = _fitted(known, vocabulary, near)
    scores = (*model.tables(), members.before, members.words, members.sums())

    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", F.xxhash64(text).alias("print"), text.alias("text")).mapInArrow(lambda b: _scored(b, vocabulary, scores), SCORES)
    tail = counts.select("word", F.col("n").alias("count"))
    joined = parts.join(tail, "word", "left").withColumn("log", F.log10(F.coalesce("count", F.lit(0)) + SMOOTH) * F.col("n"))
    each = joined.groupBy("doc_id", "print").agg(
        F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens"), F.sum(F.col("known") + F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.col("base") + F.col("log")).alias("base"), F.sum(F.col("model") + F.col("log")).alias("model"))
    # Equal rows were added up; each gets its share back.
    each = each.withColumn("row", F.explode(F.expr("sequence(1L, texts)")))
    whole = float(np.log10(vocabulary.total + SMOOTH * (vocabulary.types + 1)))
    share = lambda c: (F.col(c) / F.col("texts"))
    return each.select("doc_id", share("tokens").cast("long").alias("n_tokens"), share("known").cast("long").alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"), (share("base") - share("tokens") * whole).alias("base_score"), share("model").alias("score"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a task's texts, passed on whenever many have gathered."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        words, tails, n = (np.concatenate(x) for x in zip(*held, strict=True))
        unique, first, which = np.unique(words, return_index=True, return_inverse=True)
        return unique, tails[first], np.bincount(which, n).astype(np.int64)

    for rows in batches:
        for block in blocks(rows["text"]):
            words, tails, _ = tokens(block)
            held.append((words, tails, np.ones(words.size, np.int64)))
            if len(held) >= 8:
                held = [merged()]
                if held[0][0].size > FLUSH_WORDS:
                    yield batch("word long, tail long, n long", held[0][0].view(np.int64), *held[0][1:])
                    held = []
    if held:
        words, tails, n = merged()
        yield batch("word long, tail long, n long", words.view(np.int64), tails, n)


def _trained(known: DataFrame, vocabulary: Vocabulary) -> tuple[Model, np.ndarray]:
    """A first model from a few texts, then the average of one pass per task over all of them.

    Also returns the first model's embeddings of the class before a word.
    """
    def classes(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for block in blocks(column):
            words, tails, at = tokens(block)
            _, own, _ = vocabulary.look_up(words, tails)
            yield *contexts(own, at), own

    # Only texts of bounded length go to the driver; the pass over all texts follows in any case.
    first = known.where(F.length("text") <= FIRST_CHARS).orderBy(F.xxhash64("text")).limit(FIRST_TEXTS).toArrow()["text"].combine_chunks()
    first = first.chunk(0) if isinstance(first, pa.ChunkedArray) and first.num_chunks else first
    start = Model(vocabulary.frequency)
    if len(first):
        sample = [np.concatenate(x) for x in zip(*classes(first), strict=True)]
        rng = np.random.default_rng(8)
        for rate in (0.1, 0.05, 0.03):
            start.learn(*sample, rng, rate)
    flat = start.flat

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Model(vocabulary.frequency, flat.copy()), 0
        rng = np.random.default_rng(9)
        for rows in batches:
            for far, near, own in classes(rows["text"]):
                model.learn(far, near, own, rng, 0.02)
                seen += own.size
        if seen:
            yield _parameters(np.arange(CLASSES), np.full(CLASSES, seen), np.concatenate([model.far, model.near, model.out, model.bias[:, None]], axis=1))

    # Rows of parameters are added up wherever they meet, so no task holds the models of others.
    width = 3 * WIDTH + 1
    mean = lambda i: (F.sum(F.get("values", F.lit(i)) * F.col("seen")) / F.sum("seen")).cast("float").alias(f"v{i}")
    row, values = _fetched(known.mapInArrow(run, PARAMETERS).groupBy("row").agg(*map(mean, range(width))), width)
    if not row.size:
        return start, start.near
    tables = np.zeros((CLASSES, width))
    tables[row] = values
    flat = np.concatenate([tables[:, i * WIDTH : (i + 1) * WIDTH].ravel() for i in range(3)] + [tables[:, -1]])
    return Model(vocabulary.frequency, flat), start.near


def _fetched(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the values v0, v1, ... of a table of parameters."""
    found = rows.select("row", *[f"v{i}" for i in range(width)]).toArrow()
    return found["row"].to_numpy(), np.stack([found[f"v{i}"].to_numpy() for i in range(width)], axis=1)


def _fitted(known: DataFrame, vocabulary: Vocabulary, near: np.ndarray) -> Members:
    """The words within shared classes, each fitted to the classes that it followed in the training texts."""
    tails, size = vocabulary.member_tails, vocabulary.member_tails.size
    if not size:
        return Members(vocabulary, near)
    pairs = known.mapInArrow(lambda b: _followed(b, vocabulary), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = staged(pairs.select(F.expr(f"pair div {CLASSES}").alias("word"), F.expr(f"pair % {CLASSES}").alias("before"), "n"), "word-contexts")
    # The totals of a class are counted like a word, numbered after the real ones.
    found = pairs.where(F.col("word") >= size).toArrow()
    totals = np.zeros((ENDINGS, CLASSES), np.float32)
    totals[found["word"].to_numpy() - size, found["before"].to_numpy()] = found["n"].to_numpy()
    share = (vocabulary.member_counts / np.bincount(tails, vocabulary.member_counts, ENDINGS)[tails]).astype(np.float32)
    before = context_rows(near)

    def fit(rows: pa.Table, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        word, after, n = (rows[c].to_numpy() for c in ("word", "before", "n"))
        for i, j in zip(at[:-1], at[1:], strict=True):
            some, which = np.unique(word[i:j], return_inverse=True)
            true = np.zeros((some.size, CLASSES), np.float32)
            true[which, after[i:j]] = n[i:j]
            values = fit_words(true, share[some, None] * totals[tails[some]], before)
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, np.ascontiguousarray(values.T))], names=["row", *names])

    names = [f"v{i}" for i in range(WIDTH + 1)]
    blocks_of_words = pairs.where(F.col("word") < size).withColumn("block", F.expr(f"word div {WORD_BLOCK}"))
    row, values = _fetched(staged(in_groups(blocks_of_words, ["block"], fit, "row long, " + ", ".join(f"{v} float" for v in names)), "word-embeddings"), WIDTH + 1)
    words = np.zeros((size, WIDTH + 1), np.float32)
    words[row] = values
    return Members(vocabulary, near, words)


def _followed(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """How often each word of a shared class, and each such class, followed every context class in a task's texts."""
    size = vocabulary.member_tails.size
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        pairs, n = (np.concatenate(x) for x in zip(*held, strict=True))
        unique, which = np.unique(pairs, return_inverse=True)
        return unique, np.bincount(which, n, unique.size).astype(np.int64)

    for rows in batches:
        for block in blocks(rows["text"]):
            words, tails, at = tokens(block)
            _, own, place = vocabulary.look_up(words, tails)
            _, near = contexts(own, at)
            member = np.flatnonzero(place >= 0)
            word, before = place[member], near[member]
            held.append(np.unique(np.concatenate([word, size + vocabulary.member_tails[word]]) * CLASSES + np.tile(before, 2), return_counts=True))
            if len(held) >= 16:
                held = [merged()]
                if held[0][0].size > FLUSH_WORDS:
                    yield batch("pair long, n long", *held[0])
                    held = []
    if held:
        yield batch("pair long, n long", *merged())


def _parameters(rows: np.ndarray, seen: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    at = np.arange(len(rows) + 1) * values.shape[1]
    return batch(PARAMETERS, rows, seen, lists(values.astype(np.float32).ravel(), at))


def _scored(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, scores: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """A row per text with all that the head decides, and a row per text and word of the tail for its count."""
    far_scores, near_scores, sums, before, own_words, shares = scores
    for rows in batches:
        for block in blocks(rows["text"]):
            words, tails, at = tokens(block)
            count, own, place = vocabulary.look_up(words, tails)
            far, near = contexts(own, at)
            logs = (far_scores[far, own] + near_scores[near, own] - sums[far, near]) / np.log(10)
            shared = own >= CLASSES - ENDINGS
            head = count >= 0
            counted = np.log10(np.where(head, count, 1) + SMOOTH) * head
            model = logs + shared * (counted - shares[near, np.where(shared, own - CLASSES + ENDINGS, 0)])
            member = np.flatnonzero(place >= 0)
            model[member] += np.einsum("ij,ij->i", before[near[member]], own_words[place[member]]) / np.log(10)
            total = lambda x: np.add.reduceat(x, at[:-1])
            row = np.repeat(np.arange(block.rows), np.diff(at))
            rest = np.flatnonzero(~head)
            key = mix(words[rest] + row[rest].astype(np.uint64) * U(11))
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            first = rest[first]
            part = rows.slice(block.first, block.rows)
            take = pa.array(np.append(np.arange(block.rows), row[first]))
            zeros = np.zeros(first.size, np.int64)
            ones = np.ones(block.rows, np.int64)
            # A text's own row needs no count; a key that no word has spreads these rows evenly.
            free = mix(part["print"].to_numpy().view(np.uint64) + U(1)).view(np.int64)
            yield batch(SCORES, part["doc_id"].take(take), part["print"].take(take), np.append(free, words[first].view(np.int64)), np.append(0 * ones, n), np.append(ones, zeros), np.append(np.diff(at), zeros), np.append(total(head.astype(np.int64)), zeros), np.append(total(counted), zeros), np.append(total(model), zeros))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them; ``held_out`` marks the rest."""
    held_out = fold(F.col("doc_id"), 10) == 0
    out = score_texts(corpus_table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
