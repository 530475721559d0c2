"""Learned operators: accuracy on documents they never saw, and odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import language_id, linear, quality_model, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up rows: NULL in every column, no letters, repeated, very long.
ODD = [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0), (2, "12 $%", None, "b", 5), (3, "ab " * 90000, "xx", None, 1)]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, small):
    truth = queries.documents(spark, small).select("doc_id", "lang")
    got = queries.identified_languages(spark, small).filter("held_out").join(truth, "doc_id").filter("lang is not null").collect()
    assert len(got) > 200 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([*ODD, *((i, w * 5, w[:2], "s", 9) for i in range(10, 60) for w in ("en the of and ", "de der und das "))], SCHEMA)
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert [found[i].lang_pred for i in (None, 1, 2)] == ["und"] * 3 and found[3].lang_pred == "xx"
    assert not found[2].accepted and found[2].score == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), None).count() == 0


def test_subword_counts_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    text = bytes(random.Random(0).choices(b"abc \xc3\xa9Z!", k=5000))
    whole = language_id.subword_counts(text)
    monkeypatch.setattr(language_id, "BLOCK", 64)
    assert (language_id.subword_counts(text) == whole).all() and whole.sum() == 2 * len(text) - 1


def test_quality_of_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs, labels = queries.documents(spark, data_dir), queries.labels(spark, data_dir)
    learn = labels.filter(F.col("doc_id") % 2 == 0)
    model = quality_model.fit(docs, learn)
    got = quality_model.judge(docs, model).join(labels.filter(F.col("doc_id") % 2 == 1), "doc_id").collect()
    assert np.mean([r.kept for r in got if r.quality == 1]) > 0.99
    assert np.mean([r.kept for r in got if r.quality == 0]) < 0.05


def test_quality_with_clashing_columns(spark, small):
    docs, labels = queries.documents(spark, small), queries.labels(spark, small)
    more = docs.selectExpr("*", "'clash' as label", "1 as `a.b`", "'x' as x", "2 as score")
    got, want = (quality_model.judge(d, quality_model.fit(d, labels)).select("doc_id", "score", "kept").collect() for d in (more, docs))
    assert sorted(got) == sorted(want)


def test_quality_of_odd_rows(spark, small):
    docs = spark.createDataFrame(ODD, SCHEMA)
    model = quality_model.fit(queries.documents(spark, small), queries.labels(spark, small))
    assert quality_model.judge(docs, model).filter("score between 0 and 1").count() == len(ODD)
    assert quality_model.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")) is None
    assert quality_model.judge(docs, None).filter("kept").count() == len(ODD)
    assert quality_model.judge(docs.limit(0), model).count() == 0


def test_logistic_regression_reaches_the_optimum():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4))
    y = (rng.random(500) < linear.sigmoid(x @ [2, -1, 0, 0] + 0.5)).astype(float)
    w, b = linear.fit_logistic(x, y, l2=0)
    error = linear.sigmoid(x @ w + b) - y
    assert np.abs(x.T @ error).max() / 500 < 1e-4 and abs(error.mean()) < 1e-4
    assert np.count_nonzero(linear.fit_logistic(x, y, l1=0.05)[0]) == 2
