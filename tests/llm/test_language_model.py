"""Language-model scores: exact counts, normalised probabilities and a gain on texts not learned from."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spikesift.llm import language_model
from spikesift.llm.language_model import Model, document_scores, score_texts
from spikesift.llm.text import blocks
from tests.llm.test_dedup import LOWER, corpus


@pytest.mark.parametrize("head", [1 << 18, 20])
def test_counts_are_exact(spark, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD_WORDS", head)
    rows = [*corpus(), (None, "no id"), (7, "twice"), (7, "twice")]
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]
    counts = Counter(w for i, t in rows if i is not None and i % 3 for w in split(t))
    n, v = counts.total(), len(counts)
    want = [(str(i), len(split(t)), sum(w in counts for w in split(t)), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in split(t)), 5)) for i, t in rows]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, n int").repartition(3)
    out = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in out) == sorted(want)
    assert all(r.score < 0 for r in out)


def test_probabilities_sum_to_one():
    model = Model(np.random.default_rng(1).random(30) + 0.1)
    far, near, sums = model.tables()
    assert np.allclose(np.exp(far[3] + near[5] - sums[3, 5]).sum(), 1, atol=1e-4)


def test_all_words_after_a_context_sum_to_one(spark, monkeypatch):
    """Every word of the training texts, and an unknown one of each class, after one and the same two words."""
    monkeypatch.setattr(language_model, "OWN_COUNT", 8)
    r = random.Random(3)
    # Made-up texts in which a word's number tells much about the next one's.
    texts = [" ".join(f"w{(k * 7 + r.randrange(3)) % 900}" for k in range(i, i + r.randrange(40))) for i in range(500)] + ["x1 x2 x3"]
    known = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = known.mapInArrow(language_model._counted, "word long, tail long, n long").groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))
    vocabulary = language_model.Vocabulary(counts)
    model, near = language_model._trained(known, vocabulary)
    members = language_model._fitted(known, vocabulary, near)
    far, near, sums = model.tables()
    words = sorted({w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER))})
    hashes, tails, _ = language_model.tokens(next(blocks(pa.array([" ".join(words)]))))
    count, own, place = vocabulary.look_up(hashes, tails)
    assert (place >= 0).sum() > 50 and np.abs(members.words).max() > 0.1
    shared = own - language_model.CLASSES + language_model.ENDINGS
    for a, b in ((own[50], own[90]), (0, 0)):
        chance = np.exp(far[a] + near[b] - sums[a, b])
        within = (count + 0.1) * np.exp(np.where(place >= 0, members.words[place] @ members.before[b], 0)) / 10 ** members.sums()[b, np.maximum(shared, 0)]
        unknown = chance[-language_model.ENDINGS :] * 0.1 / 10 ** members.sums()[b]
        assert abs((chance[own] * np.where(shared >= 0, within, 1)).sum() + unknown.sum() - 1) < 1e-3


def test_held_out_texts_gain_over_word_counts(spark):
    out = document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out")
    r = out.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert r[0] > r[1] + 0.05


def test_empty_tables(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert score_texts(spark.createDataFrame([(1, None), (2, "a b")], schema), F.lit(False)).where("train_tokens = 0").count() == 2


def test_words_are_fitted_to_the_optimum():
    """Also a word that always follows one class, one that never does and one without any count."""
    rng = np.random.default_rng(1)
    before = language_model.context_rows(rng.normal(size=(40, 24)).astype(np.float32))
    true = rng.poisson(3, (6, 40)).astype(np.float32)
    true[3], true[4], true[5] = 0, 0, 0
    true[4, 7] = 500
    noise = rng.uniform(1, 5, (6, 40)).astype(np.float32)
    words = language_model.fit_words(true, noise, before)

    def objective(w):
        odds = language_model.WORD_NOISE * np.exp(-(w @ before.T.astype(float)))
        gain = -true * np.log1p(odds) - language_model.WORD_NOISE * noise * np.log1p(1 / odds)
        return gain.sum(1) - language_model.WORD_PENALTY * (w**2).sum(1) / 2

    best = objective(words.astype(float))
    assert (best > objective(np.zeros_like(words, dtype=float))).all()
    for _ in range(200):
        assert (objective(words + rng.normal(0, 0.3, words.shape)) < best).all()
