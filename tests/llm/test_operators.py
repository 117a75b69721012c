"""Operators against plain versions on small rows, odd ones included.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import domain_mix, id_coder, id_files, near_duplicates, near_lines, neighbour_graph, page_text, piece_counts, quality_rules, word_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, measures int"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "dor", "fel", "gim", "hus", "jat", "kip")]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Plain and odd documents: nulls, empty, white space only, very long, repeated, near copies."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = [text(rng.randrange(60, 200)) for _ in range(60)]
    near = texts[0].split()
    near[5] = "changed"
    texts += [None, "", " \t\n ", "one", "One two", "one two", text(30_000), texts[1], texts[1].upper(), " ".join(near)]
    texts += ["\n".join(["a line that stands in several of these documents"] * 3 + [text(60)]), "x" * 5000, "é 漢字 <|endoftext|> it's"]
    return [(i, x, None if i % 7 == 0 else "en", None if i % 11 == 0 else "s", None, "own", "own", 1) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, rows, empty):
    got = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    for i, text, *_ in rows:
        w, seen = words_of(text), collections.Counter()
        windows = list(zip(w, w[1:], w[2:]))
        seen.update(windows)
        repeated = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(6)
    plain = lambda k: " ".join(rng.choice(WORDS) for _ in range(80))
    rows = [(i, plain(i) + (" %%" * 12 if i % 2 else ""), "en", "signs" if i % 2 else "plain") for i in range(400)]
    rows.append((1000, plain(3) + " %%" * 12, "en", "plain"))
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert 1 in kept and 0 in kept and 1000 not in kept


def test_word_bpe_equals_the_library(docs, rows, empty):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in word_bpe.encoded(docs, path).collect()}
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == plain.decode(ids, skip_special_tokens=False)
    assert word_bpe.digests(empty, path).count() == 0


def test_piece_counts(docs, rows, empty):
    pieces = {bytes([b]) for b in range(256)} | {w[:k].encode() for w in WORDS for k in (2, 3, 5)} | {b"orka", b"n", b"anxyz"}
    automaton = piece_counts.PieceAutomaton(pieces)
    words = ["kaban", "kadorkab", "anxy", "", "anxyzanx", "lodor", "日本"]

    def greedy(w):
        n = i = 0
        while i < len(w):
            i += next(k for k in range(len(w) - i, 0, -1) if w[i : i + k] in pieces)
            n += 1
        return n

    assert automaton.count(pa.array(words, pa.large_string())).tolist() == [greedy(w.encode()) for w in words]
    path = tokenizer("byte_bpe_50k.tiktoken")
    got = {r.doc_id: r.n_words for r in piece_counts.counted(docs, path).collect()}
    assert got == {i: len(words_of(text)) for i, text, *_ in rows}
    assert piece_counts.counted(empty, path).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 16))
    x[100:140] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbour_graph.nearest(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 50))
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q, found in got.items():
        sim = unit @ unit[q]
        sim[q] = -2
        hits += len({v for v, _ in found} & set(np.lexsort((np.arange(1500), -sim.round(12)))[:5].tolist()))
        assert np.allclose([s for _, s in found], sim[[v for v, _ in found]])
    assert hits >= 0.9 * 5 * len(got)
    assert [v for v, _ in got[100]] == [101, 102, 103, 104, 105]
    few = neighbour_graph.nearest(df.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbour_graph.nearest(df.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_near_duplicates_equal_an_exact_join(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = words_of((text or "").lower())
        sets[i] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set()
    first = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((first[i], first[j]))
                first = {k: a if v == b else v for k, v in first.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.groups(docs, width=3, percent=85).collect()}
    assert got == {i: (len(s), first[i], first[i] == i) for i, s in sets.items()}
    assert near_duplicates.keep_one_each(docs).columns == docs.columns
    assert near_duplicates.groups(empty).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one two"), (None, "one two"), (1, "one two"), (2, "one two"), (3, None)]
    got = near_duplicates.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "one two"), (0, "one two"), (1, "one two"), (3, None)]


def test_links_of_a_node_form_a_forest():
    near = np.array([(i, j) for i in range(40) for j in range(i + 1, 40)])
    alike = np.random.default_rng(3).random(len(near))
    assert len(near_duplicates.strongest_links(near, alike, np.arange(40))) == 39
    assert len(near_duplicates.strongest_links(near, alike, np.arange(40) % 4)) == 3


def test_a_cluster_in_several_nodes_is_compared_once(spark):
    marks = lambda seed: np.random.default_rng(seed).integers(0, 2**32, near_duplicates.TREES * near_duplicates.DEPTH, np.uint32).tobytes()
    # 1, 2 and 3 look alike, as do 4 and 5; 6 is like no other.
    rows = [(i, i, bytearray(marks(seed))) for i, seed in ((1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 2))]
    nodes = spark.createDataFrame([(node, i) for node in (10, 11, 12) for i in range(1, 7)], "node long, id long")
    got = near_duplicates.undecided(nodes, spark.createDataFrame(rows, "id long, grp long, sketch binary"), 0.7).collect()
    together = {}
    for r in got:
        together.setdefault(r.node, []).append(r.id)
    assert sorted(map(sorted, together.values())) == [[1, 2, 3], [4, 5]]


def test_many_near_copies_form_one_group(spark):
    rng = random.Random(8)
    base = [rng.choice(WORDS) + str(k) for k in range(200)]
    rows = []
    for i in range(700):
        text = list(base)
        text[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(text)))
    assert near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count() == 1


def test_copies_that_only_their_source_links(spark):
    rng = random.Random(9)
    base = [rng.choice(WORDS) + str(k) for k in range(400)]
    rows = [(5000, " ".join(base))]
    for i in range(2000):
        text = list(base)
        for k in rng.sample(range(0, 400, 5), 8):  # leaves 82 % of the shingles in common with the source, 66 % with other copies
            text[k + 2] = f"new{i}"
        rows.append((i, " ".join(text)))
    assert near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count() == 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_pairs_and_distance(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 12))) for _ in range(250)]
    lines = sorted(set(lines))
    for edits in (1, 2):
        df = spark.createDataFrame([(i, x, i) for i, x in enumerate(lines)], "id long, line string, first long")
        got = {(r.a, r.b) for r in near_lines.close_pairs(near_lines.line_pairs(df, edits), df, edits).collect()}
        assert got == {(i, j) for j in range(len(lines)) for i in range(j) if edit_distance(lines[i], lines[j]) <= edits}


def test_repeated_lines_go_after_the_first(spark, docs, empty):
    line = "this line of the test is long enough to be looked at by the rule"
    rows = [(3, f"{line}\nkeep"), (1, f"start\n{line}\n{line}"), (2, line.replace("test", "tests")), (4, None), (5, ""), (5, "")]
    got = near_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), removed="gone").collect()
    assert sorted((r.doc_id, r.text, r.gone) for r in got if r.text) == [(1, f"start\n{line}", 1), (3, "keep", 1)]
    assert len(got) == 6
    assert near_lines.without_repeats(docs).columns == docs.columns
    assert near_lines.without_repeats(empty).count() == 0


def test_short_copies_go(spark):
    rows = [(1, "All rights reserved.\nfirst\n}"), (2, "All rights reserved.\nsecond\n}")]
    got = near_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "second\n}"}


def test_domain_rates(spark, docs, empty):
    rng = random.Random(3)
    text = lambda bad: " ".join([rng.choice(WORDS) for _ in range(50)] + (["vilest"] if bad else []))
    df = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in domain_mix.mixed(df, labels).collect()}
    assert kept == {i for i in range(600) if i % 5}
    assert domain_mix.mixed(docs, labels).columns == docs.columns
    assert domain_mix.mixed(empty, labels).count() == 0


@pytest.mark.parametrize("weights", [{"clean": 0.5, "toxic": 0.5}, {"clean": 0.0, "toxic": 1.0}, {"toxic": 0.1, "clean": 0.9}])
def test_targets_are_met_by_dropping_and_repeating(spark, weights):
    rng = random.Random(12)
    text = lambda bad: " ".join([rng.choice(WORDS) for _ in range(50)] + (["vilest"] if bad else []))
    df = spark.createDataFrame([(i, text(i % 5 == 0)) for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    rates = domain_mix.document_rates(df, domain_mix.label_domains(labels), weights)
    assert rates.columns == ["doc_id", "n_tokens", "memberships", "rate"]
    sums = rates.agg(*[F.sum(F.col("n_tokens") * F.col("memberships")[k] * F.col("rate")) for k in (0, 1)]).first()
    # Every document belongs a little to both domains, so neither can vanish.
    assert abs(sums[0] / sum(sums) - list(weights.values())[0]) < (0.005 if all(weights.values()) else 0.15)
    mixed = domain_mix.mixed(df, labels, weights)
    assert abs(mixed.where("doc_id % 5 = 0").count() / mixed.count() - weights["toxic"]) < 0.03


def test_unreachable_targets_are_reported(spark):
    df = spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, domain string")
    with pytest.warns(UserWarning, match="a 0.500 of 0.900"):
        domain_mix.document_rates(df, labels, {"a": 0.9, "b": 0.1})
    assert domain_mix.document_rates(df, labels, {"a": 0.0, "b": 0.0}).where("rate > 0").count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choice(WORDS) for _ in range(rng.choice([2, 5, 8, 12]))) for _ in range(25)]
    docs = []
    for i in range(90):
        lines = []
        for _ in range(4):
            line = rng.choice(base)
            k = rng.randrange(len(line))
            lines.append(rng.choice([line, line[:k] + line[k + 1 :], line[:k] + "#" + line[k:], line[:k] + "#" + line[k + 1 :], line[:k] + "##" + line[k:]]))
        docs.append((i, "\n".join(lines), 7))
    docs.append((90, "y" * 20_000 + "\n" + "y" * 20_001, 7))
    got = near_lines.without_repeats(spark.createDataFrame(docs, "doc_id long, text string, n_removed int"), removed="n_removed")
    assert got.columns == ["doc_id", "text", "n_removed"]
    got, seen, want = {r.doc_id: (r.text, r.n_removed) for r in got.collect()}, [], {}
    for i, text, _ in docs[:-1]:
        kept = []
        for line in text.split("\n"):
            # Only lines of 40 characters and more go for one that is nearly equal.
            near = [x for x in seen if x == line or (min(len(x), len(line)) >= 40 and abs(len(x) - len(line)) <= 1 and distance(x, line) <= 1)]
            if len(line) < 15 or not near:
                kept.append(line)
            seen.append(line)
        want[i] = ("\n".join(kept), len(text.split("\n")) - len(kept))
    want[90] = ("y" * 20_000, 1)
    assert got == want


def test_id_blocks():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [65535] * 3000, rng.integers(0, 65536, 5000), rng.zipf(1.3, 50_000) % 50_000):
        block = id_coder.encode(np.array(ids, np.int64))
        assert id_coder.decode(block).tolist() == list(ids)
    damaged = bytearray(block)
    damaged[-len(block) // 3] ^= 1
    with pytest.raises(ValueError):
        id_coder.decode(bytes(damaged))


def test_tables_of_the_id_model_fit_the_cache():
    model = id_coder.Model()
    assert sum(x.nbytes for x in (model.follow1, model.trust1, model.follow2, model.trust2)) < 2**20


def test_id_files(spark, docs, rows, empty, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    id_files.write_ids(docs, f"{tmp_path}/ids", path)
    got = {r.doc_id: (r.start, r.ids) for r in id_files.read_ids(spark.read.parquet(f"{tmp_path}/ids")).collect()}
    start = 0
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[i] == (start, ids)
        start += len(ids)
    id_files.write_ids(empty, f"{tmp_path}/none", path)
    assert id_files.read_ids(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def test_white_space_keeps_its_tokens():
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = ["a  b", "a\n\n b", "  ", "a   b", "a  b", "a \n \n b", "a\t b ", "a \x01b", "it's so,a;b 'll <|endoftext|> x|y,", ""]
    ids, sizes = id_files.token_ids(id_files.Pieces(plain), pa.array(texts))
    assert ids.tolist() == [i for x in texts for i in plain.encode(x, add_special_tokens=False).ids]
    assert sizes.sum() == len(ids)
    # No private-use character is left to mark cuts with.
    every = "".join(map(chr, range(0xE000, 0xF8FF))) + " a b"
    assert id_files.token_ids(id_files.Pieces(plain), pa.array([every]))[0].tolist() == plain.encode(every, add_special_tokens=False).ids


def test_page_text(spark):
    article = '<div class="post-{}"><h2>T</h2><p>First  text &amp; more of it, long enough<p>next <b>one<br>here</div>'
    page = "<html><head><title>x</title><script>var a='</p>'</script></head><body><nav><a href=#>Menu</a></nav>{}<div class='comments'>{}</div><footer>f</footer>"
    rows = [(i, f"https://a.example/{i}", page.format(article.format(i), "<p>said</p>" * i)) for i in range(6)]
    # One page whose other container is longer than the article follows its host.
    rows.append((10, "http://a.example/x", page.format(article.format(10) + "<div class='extra'>" + "<p>other words</p>" * 40 + "</div>", "")))
    rows += [(11, None, None), (12, "", ""), (13, "not a url", "plain text < 3")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("own"))
    got = {r.page_id: r.text_ for r in page_text.main_text(df.withColumn("text", F.lit("own"))).collect()}
    want = "T\nFirst text & more of it, long enough\nnext one here"
    assert got == {**{i: want for i in (*range(6), 10)}, 11: "", 12: "", 13: "plain text < 3"}
    assert page_text.main_text(df.limit(0)).count() == 0


def test_title_and_lead_outside_the_longest_container():
    body = "<div class=body><p>" + "long text " * 40 + "</div>"
    for page in ("<body><article><h1>Title</h1><p>Lead</p>{}</article><div>other</div>", "<body><h1>Title</h1><p>Lead</p>{}"):
        page = page_text.read_page(page.format(body))
        assert page.text_at([]) == "Title\nLead\n" + ("long text " * 40).strip()
        assert page.paths[page.best_container()[0]] in ("/body/article", "/body")
