"""Phrases whose words stand together more often than their parts would suggest, per language.

Phrases are mined length by length. Texts are cut into shards, and each shard is mined completely: it reports
every phrase that is as frequent there as the shard's share of the language asks for, so each phrase that is
frequent overall is reported by one shard at least. A phrase is looked for only where both its shorter parts
are frequent, which fixed-size bit tables tell. Where a shard had to leave rarer phrases out, the union of what
shards reported is counted again over all texts, so that all counts are exact.

Within tasks a word is a 64-bit hash of its language and text; phrases are joined to their words only for output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikesift.llm.tables import batch, corpus_table
from spikesift.llm.text import Block, U, blocks, mix
from spikesift.llm.tokens import _spread
from spikesift.session import staged

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
APART = BREAK.copy()
APART[[0x20, 0x09]] = True
SHARD_WORDS = 1 << 21
PAGE_BITS = 15  # Spark builds bit tables in pages of 4096 bytes
MOST_BITS = 27
GROUP_ROWS = 200_000


def turned(words: list[np.ndarray]) -> np.ndarray:
    """One number for a phrase from its words' hashes; ``place`` does the same in Spark."""
    return reduce(lambda h, w: ((h << U(21)) | (h >> U(43))) ^ w, words)


def place(words: list[str], bits: int) -> Column:
    """The bit of a phrase in a table of 2**bits bits."""
    h = reduce(lambda h, w: F.shiftleft(h, 21).bitwiseOR(F.shiftrightunsigned(h, 43)).bitwiseXOR(F.col(w)), words[1:], F.col(words[0]))
    return h.bitwiseAND(F.lit(2**bits - 1))


def names(k: int) -> list[str]:
    return [f"w{i}" for i in range(1, k + 1)]


def marked(frequent: DataFrame, k: int) -> np.ndarray:
    """A bit table of the frequent phrases of k words, 8 bits or more to a phrase up to 16 MB in all.

    In a fuller table more rare phrases are counted for nothing; frequent ones are never missed.
    """
    bits = min(MOST_BITS, max(PAGE_BITS, 3 + frequent.count().bit_length()))
    at = frequent.select(place(names(k), bits).alias("at"))
    pages = at.groupBy(F.shiftright("at", PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(F.lit(2**PAGE_BITS - 1))).alias("bits"))
    out = np.zeros((2 ** (bits - PAGE_BITS), 2 ** (PAGE_BITS - 3)), np.uint8)
    for r in pages.toLocalIterator():
        out[r["page"]] = np.frombuffer(r["bits"], np.uint8)
    return out.ravel()


def has(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    at = h & U(table.size * 8 - 1)
    return (table[at >> U(3)] >> (at & U(7)).astype(np.uint8)) & 1 > 0


def words_of(block: Block, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and the number of the piece it is in; ``langs`` has a number per row."""
    starts, ends, at = block.words(APART)
    row = np.repeat(np.arange(block.rows), np.diff(at))
    breaks = np.zeros(block.data.size + 1, np.int64)
    np.cumsum(BREAK[block.data], out=breaks[1:])
    return starts, ends, mix(block.hashes(starts, ends) + langs[row] * U(0x9E3779B97F4A7C15)), breaks[starts] + row


class Shard:
    """The phrases of k words in a bounded run of texts.

    ``parts`` marks the frequent phrases of k - 1 words; ``only``, if given, the phrases to count at all.
    """

    def __init__(self, k: int, parts: np.ndarray, only: np.ndarray | None, totals: dict[int, int], least: int):
        self.k, self.parts, self.only, self.totals, self.least = k, parts, only, totals, least
        self.clear()

    def clear(self) -> None:
        self.seen, self.sizes = 0, {}
        self.rows = [np.zeros((self.k + 1, 0), np.uint64)]

    def add(self, words: np.ndarray, piece: np.ndarray, langs: np.ndarray) -> None:
        k, n = self.k, words.size - self.k + 1
        self.seen += words.size
        for lang, size in zip(*np.unique(langs, return_counts=True), strict=True):
            self.sizes[int(lang)] = self.sizes.get(int(lang), 0) + int(size)
        if n < 1:
            return
        part = has(self.parts, turned([words[i : i + n + 1] for i in range(k - 1)]))
        keep = np.flatnonzero((piece[:n] == piece[k - 1 :]) & part[:-1] & part[1:])
        phrases = [words[keep + i] for i in range(k)]
        found = np.stack([*phrases, langs[keep]])
        self.rows.append(found if self.only is None else found[:, has(self.only, turned(phrases))])

    def report(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The phrases that reach the shard's support, their counts, and how often another one may occur here."""
        rows = np.concatenate(self.rows, axis=1)
        _, first, n = np.unique(mix(turned([mix(w + U(i)) for i, w in enumerate(rows[:-1])])), return_index=True, return_counts=True)
        support = {lang: 1 if self.only is not None else max(1, -(-self.least * size // self.totals[lang])) for lang, size in self.sizes.items()}
        langs, which = np.unique(rows[-1, first], return_inverse=True)
        enough = n >= np.array([support[int(x)] for x in langs], np.int64)[which]
        self.clear()
        return rows[:-1, first[enough]], n[enough], max(support.values(), default=1) - 1


def counted_words(docs: DataFrame) -> DataFrame:
    """All words of ``docs`` (text, lang, tongue): w1, lang, word, n."""
    schema = "w1 long, lang string, word string, n long"

    def merged(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        _, first, which = np.unique(rows["w1"].to_numpy(), return_index=True, return_inverse=True)
        kept = rows.take(pa.array(first))
        return batch(schema, kept["w1"], kept["lang"], kept["word"], np.bincount(which, rows["n"].to_numpy()).astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for rows in batches:
            tongue = rows["tongue"].to_numpy().view(np.uint64)
            for block in blocks(rows["text"]):
                starts, ends, words, _ = words_of(block, tongue[block.first : block.first + block.rows])
                if not words.size:
                    continue
                _, first, n = np.unique(words, return_index=True, return_counts=True)
                row = np.searchsorted(block.offsets, starts[first], "right") - 1
                sizes = (ends - starts)[first]
                raw = block.data[_spread(starts[first], sizes)]
                raw = raw + 32 * ((raw >= 65) & (raw <= 90)).astype(np.uint8)
                text = pa.Array.from_buffers(pa.string(), first.size, [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32).tobytes()), pa.py_buffer(raw.tobytes())])
                held.append(batch(schema, words[first].view(np.int64), rows["lang"].take(pa.array(block.first + row)), text, n))
                if sum(x.num_rows for x in held) > SHARD_WORDS:
                    held = [merged(held)]
                    if held[0].num_rows > SHARD_WORDS // 2:
                        yield held.pop()
        if held:
            yield merged(held)

    return docs.mapInArrow(run, schema).groupBy("w1", "lang", "word").agg(F.sum("n").alias("n"))


def counted_phrases(docs: DataFrame, k: int, *limits) -> DataFrame:
    """What the shards report: phrases of k words (w1, ..., n), and in ``missed`` how many a shard may hold of any other."""
    schema = ", ".join(f"{w} long" for w in names(k)) + ", n long, missed long"

    def reported(shard: Shard) -> pa.RecordBatch:
        # A row of its own, without a phrase, tells what the shard may have left out.
        words, n, missed = shard.report()
        words = np.append(words, np.zeros((k, 1), np.uint64), axis=1).view(np.int64)
        return batch(schema, *words, np.append(n, 0), np.append(n * 0, missed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(k, *limits)
        for rows in batches:
            tongue = rows["tongue"].to_numpy().view(np.uint64)
            for block in blocks(rows["text"]):
                own = tongue[block.first : block.first + block.rows]
                starts, _, words, piece = words_of(block, own)
                shard.add(words, piece, own[np.searchsorted(block.offsets, starts, "right") - 1])
                if shard.seen >= SHARD_WORDS:
                    yield reported(shard)
        if shard.seen:
            yield reported(shard)

    return docs.mapInArrow(run, schema).groupBy(*names(k)).agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))


def frequent_phrases(docs: DataFrame, k: int, parts: np.ndarray, totals: dict[int, int], least: int) -> DataFrame:
    """Exact counts (w1, ..., n) of the phrases of k words that occur ``least`` times or more."""
    found = staged(counted_phrases(docs, k, parts, None, totals, least), "phrases")
    if missed := found.agg(F.sum("missed")).first()[0]:
        # What can still reach the limit with all that shards left out is counted again.
        open_ = found.where(f"n > 0 AND n + {missed} >= {least}")
        found = counted_phrases(docs, k, parts, marked(open_, k), totals, least)
    return staged(found.where(f"n >= {least}").drop("missed"), "phrases")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, cover: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in a language, and how strongly they hold together.

    Takes ``text`` and ``lang`` of ``docs``, A-Z lower-cased; words end at spaces and tabs, and phrases don't cross
    .,;:!? or line ends. A null text is empty, a null language ``und``. A phrase of frequency a is cut where it
    holds together least: into parts of frequencies l and r, the first of the cuts with the lowest ``score``,
    1000000 * a * a / (l * r) rounded down. Phrases within a longer one that has ``cover`` hundredths of their
    frequency or more are left out. Returns lang, phrase, a, l, r, n (words in the language) and score. The number of
    languages should be small, as their totals pass through the driver; repeated rows count each time.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("tongue"))
    words = staged(counted_words(docs), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n")).withColumn("tongue", F.xxhash64("lang")).collect()
    totals = {r["tongue"] % 2**64: r["n"] for r in sizes}
    words = words.where(f"n >= {least}")
    counts = {1: words.select("w1", "n")}
    for k in range(2, longest + 1):
        counts[k] = frequent_phrases(docs, k, marked(counts[k - 1], k - 1), totals, least)

    texts = words.select("w1", "lang", "word")
    languages = docs.sparkSession.createDataFrame([(r["lang"], r["n"]) for r in sizes], "lang string, n long")
    out = []
    for k in range(2, longest + 1):
        rows = counts[k].withColumnRenamed("n", "a")
        cuts = []
        for c in range(1, k):
            for side, part in (("l", names(k)[:c]), ("r", names(k)[c:])):
                known = counts[len(part)].toDF(*part, f"{side}{c}")
                rows = rows.join(known, part)
            cuts.append(F.struct(F.expr(f"(CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) * 1000000BD) div (CAST(l{c} AS DECIMAL(15)) * CAST(r{c} AS DECIMAL(15)))").alias("score"), F.lit(c).alias("cut"), F.col(f"l{c}").alias("l"), F.col(f"r{c}").alias("r")))
        rows = rows.select(*names(k), "a", (F.least(*cuts) if len(cuts) > 1 else cuts[0]).alias("cut"))
        inside = [counts[m].select(*[F.col(f"w{i + j}").alias(f"w{j}") for j in range(1, k + 1)], "n") for m in range(k + 1, longest + 1) for i in range(m - k + 1)]
        if inside:
            cover_of = reduce(DataFrame.union, inside).groupBy(*names(k)).agg(F.max("n").alias("_longer"))
            rows = rows.join(cover_of, names(k), "left").where(f"_longer IS NULL OR 100 * _longer < {cover} * a")
        for w in names(k):
            rows = rows.join(texts.toDF(w, "lang", f"_{w}") if w == "w1" else texts.drop("lang").toDF(w, f"_{w}"), w)
        out.append(rows.select("lang", F.concat_ws(" ", *[f"_{w}" for w in names(k)]).alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    return reduce(DataFrame.union, out).join(F.broadcast(languages), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def leading(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their ``rank``: by score, then frequency, then text.

    Groups of bounded size are ranked first, so that no task orders a whole language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    phrases = staged(phrases, "collocations")
    groups = 1 + phrases.count() // GROUP_ROWS
    first = phrases.withColumn("_group", F.expr(f"pmod(xxhash64(phrase), {groups})"))
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top).drop("_group")


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the corpus."""
    out = leading(collocations(corpus_table(spark, folder, "documents")), 2000)
    return out.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
