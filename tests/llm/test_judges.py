"""Quality rules and classifiers: exact statistics, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spikesift.llm.language import document_languages, identify_language
from spikesift.llm.quality_model import document_quality, score_quality
from spikesift.llm.quality_rules import judge_quality, judged_documents
from tests.llm.test_dedup import corpus


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def rule_numbers(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    w = word.findall(text)
    windows = Counter(zip(w, w[1:], w[2:], strict=False))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if word.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics_are_exact(spark):
    rows = [*corpus(), (5000, "a b c\na b c\n\n \n \nx|<&é> a b c"), (None, None)]
    docs = spark.createDataFrame([(*x, "old") for x in rows], "doc_id long, text string, kept string").repartition(3)
    out = judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out)
    assert got == sorted((str(i), *rule_numbers(t)) for i, t in rows)
    for r in out:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept != r.base_failed


def quality(spark, folder, out):
    return out.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")


def test_forest_rejects_junk_and_keeps_clean_texts(spark, folder):
    out = quality(spark, folder, judged_documents(spark, folder)).where("NOT base_failed")
    kept = {r["quality"]: r["k"] for r in out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert kept[1] > 0.99
    assert kept[0] < 0.05


def test_held_out_languages(spark, folder):
    out = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    r = out.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.min("score"), F.max("score")).first()
    assert r[0] > 0.97
    assert 0 <= r[1] <= r[2] <= 1


def test_held_out_quality(spark, folder):
    out = quality(spark, folder, document_quality(spark, folder)).where("held_out")
    right = {r["quality"]: r["k"] for r in out.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("k")).collect()}
    assert right[1] > 0.95
    assert right[0] > 0.8


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string, label int"
    rows = [(1, "some words", "en", None, 1), (1, "some words", "en", None, 1), (2, None, None, "x", None), (None, "", "de", None, 3), (3, "12 34 !", "de", None, 3), (4, "ab", None, "", None)]
    labels = "doc_id long, quality int"
    for docs in (spark.createDataFrame([], schema), spark.createDataFrame(rows, schema)):
        n = docs.count()
        assert score_quality(docs, spark.createDataFrame([], labels)).count() == n
        assert score_quality(docs, spark.createDataFrame([(1, 1), (2, 0), (9, None)], labels)).where("score BETWEEN 0 AND 1").count() == n
        out = identify_language(docs, docs)
        assert out.count() == n
        assert {r.lang_pred for r in out.where("doc_id IN (2, 3) OR doc_id IS NULL").collect()} <= {"und"}
        assert out.where("doc_id = 1 AND lang_pred = 'und'").count() == 0
        assert judge_quality(docs, spark.createDataFrame([(1, 1)], labels)).count() == n
