"""Language prediction: the kernel against a plain version, and held-out accuracy; made-up texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import queries, string_kernel

SCHEMA = "doc_id long, text string, lang string, source string, lang_pred int, held_out string"
PARTS = {"aa": ["ka", "lo", "mi", "nu"], "bb": ["ska", "lö", "mit", "ung"], "cc": ["де", "но", "ка", "ра"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda lang: "".join(rng.choice(PARTS[lang]) for _ in range(rng.randrange(1, 5)))
    out = []
    for i in range(600):
        lang = rng.choice(["aa", "aa", "aa", "bb", "cc"])
        out.append((i, " ".join(word(lang) for _ in range(rng.randrange(8, 60))).capitalize(), lang, "s", 1, "own"))
    odd = [None, "", " 12, 13! \x00", "q", "Q" * 300_000, "漢字"]
    return out + [(1000 + i, x, None if i % 2 else "aa", None, 1, "own") for i, x in enumerate(odd)] + [(2000, *out[0][1:])] * 50


def test_likeness_equals_the_plain_kernel(spark, rows):
    texts = ["Mi ka.", "loka mi-nu", "ÄÖ ü 12", "mi", "ка де"]
    kernel = string_kernel.landmark_kernel(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    runs = [string_kernel.letter_runs(t.lower()) for t in texts]
    known = set().union(*runs)
    landmarks = sorted(sorted(r) for r in runs)
    tried = [*texts, "kaka lo x 7", "a" * 50]
    got = np.concatenate(list(kernel.scores(pa.array(tried))))
    for text, row in zip(tried, got):
        mine = string_kernel.letter_runs(text.lower()) & known
        # Letters outside the landmarks count as one unknown letter and match nothing here.
        want = [len(mine & set(x)) / math.sqrt(max(len(mine), 1) * len(x)) for x in landmarks]
        assert np.allclose(row, want, atol=1e-6), text


def test_held_out_languages(spark, rows):
    held = F.col("doc_id") % 4 == 2
    found = {r.doc_id: r for r in string_kernel.with_language(spark.createDataFrame(rows, SCHEMA).repartition(3), held).collect()}
    tested = [r for r in rows[:600] if r[0] % 4 == 2]
    assert sum(found[r[0]].lang_pred == r[2] for r in tested) >= 0.98 * len(tested)
    assert all(found[r[0]].held_out == (r[0] % 4 == 2) and 0 <= found[r[0]].score <= 1 for r in rows)
    assert [(found[1000 + i].lang_pred, found[1000 + i].score) for i in range(3)] == [("und", 0.0)] * 3
    assert found[1003].lang_pred in PARTS and found[1005].lang_pred in PARTS


def test_language_and_source_of_tested_rows_do_not_matter(spark, rows):
    held = F.col("doc_id") % 4 == 2
    run = lambda rs: sorted(map(tuple, string_kernel.with_language(spark.createDataFrame(rs, SCHEMA).coalesce(1), held).collect()), key=str)
    other = [(i, t, "bb" if i % 4 == 2 else x, "other", *more) for i, t, x, _, *more in rows]
    assert run(rows) == run(other)


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame([(1, "some text", None, None, 1, "x"), (2, "12", "aa", None, 1, "x")], SCHEMA)
    assert {(r.lang_pred, r.score) for r in string_kernel.with_language(docs, F.lit(False)).collect()} == {("und", 0.0)}
    assert string_kernel.with_language(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_query_on_the_given_documents(spark, odd_dir):
    found = queries.document_languages(spark, odd_dir)
    assert [f.dataType.simpleString() for f in found.schema] == ["bigint", "boolean", "string", "double"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "lang").distinct()
    right = found.where("held_out").join(docs.where("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
