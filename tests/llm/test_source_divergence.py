"""Differences between sources against a plain version; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedpulse.llm import queries, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"
WORDS = ["Haus", "haus", "été", "naïve", "a1b", "x", "漢字", "don't", "tree", "Tree", "LEAF", "root", "moss", "fern", "bark"]


def plain(rows, least=3, top=200):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms)
        groups[lang or "", source or ""] += counts
        seen[lang or ""].update(counts.keys())
    out = set()
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        counts = {s: {t: c[t] for t in kept} for (x, s), c in groups.items() if x == lang}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        f = lambda p, q: (p - q) * (p - q) // q
        p, q = {s: share(c) for s, c in counts.items()}, share(whole)
        for s in counts:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(sorted(found))}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    some = lambda: " ".join(rng.choice(WORDS) + rng.choice(["", ".", ",\n", "\x00"]) for _ in range(rng.randrange(1, 40)))
    out = [(i, some(), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "own", 1) for i in range(150)]
    out += [(200, None, "en", "empty", "own", 1), (201, "", None, "a", "own", 1), (202, "rare words only", "xx", "a", "own", 1), (203, None, "xx", "b", "own", 1)]
    return out + [out[0]] * 3 + [(204, "tree " * 50_000, "de", "long", "own", 1)]


@pytest.mark.parametrize("top", [200, 3])
def test_equals_the_plain_version(spark, rows, top):
    found = source_divergence.divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), top=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, top=top))


def test_tasks_that_hand_on_their_counts_often_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "TERMS_HELD", 5)
    monkeypatch.setattr(source_divergence, "CELLS", 7)
    found = source_divergence.term_counts(spark.createDataFrame(rows, SCHEMA), "text", "lang", "source")
    assert found.where("term = 'tree'").groupBy().sum("n").first()[0] > 50_000
    assert set(map(tuple, source_divergence.divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == plain(rows)


def test_shares_stay_exact_beyond_64_bits():
    counts, totals = np.array([10**14 - 1, 1, 7]), np.array([10**14, 10**14, 7])
    assert source_divergence.shares(counts, totals).tolist() == [1 + 10**9 * a // b for a, b in zip(counts.tolist(), totals.tolist())]


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_on_the_given_documents(spark, odd_dir):
    found = queries.source_differences(spark, odd_dir)
    assert [f.dataType.simpleString() for f in found.schema] == ["string", "string", "string", "string", "bigint", "int"]
    documents = [(r.doc_id, r.text, r.lang, r.source) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert set(map(tuple, found.collect())) == plain(documents)
