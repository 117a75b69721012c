"""How far the word use of each source lies from that of other sources of its language.

``bytes.translate`` lowers ASCII letters and blanks everything that is neither a
letter nor outside ASCII, so ``bytes.split`` yields the terms of a text and a
``Counter`` their frequencies.  Tasks add these up for each language and source
before anything is shuffled; terms in fewer than three documents of a language
do not count for it.

A term's share in a group is ``1 + floor(10**9 * (count + 1) / (N + V))`` with N
occurrences of V kept terms; two shares p and q differ by
``floor((p - q)**2 / q)``.  All of this is whole numbers.

Defined cases: null texts, languages and sources are empty strings; a group
without terms is compared like any other, with difference 0 if its language
keeps no term; repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.storage import stored

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
TERMS_HELD = 400_000  # terms of all groups that a task adds up before it hands them on
CELLS = 2_000_000  # shares of terms in sources that are compared at a time


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs) as added up by each task; an empty term stands for the group itself."""

    def rows(held: dict) -> pa.RecordBatch:
        groups = [(*group, [b"", *seen], [0, *map(total.__getitem__, seen)], [0, *seen.values()]) for group, (total, seen) in held.items()]
        size = [len(terms) for *_, terms, _, _ in groups]
        repeat = lambda values: pa.array(values, pa.string()).take(pa.array(np.repeat(np.arange(len(size)), size)))
        flat = lambda k, kind: pa.array([x for g in groups for x in g[k]], kind)
        columns = [repeat([g[0] for g in groups]), repeat([g[1] for g in groups]), flat(2, pa.binary()).cast(pa.string()), flat(3, pa.int64()), flat(4, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for words, *group in zip(*(batch.column(k) for k in range(3))):
                counts = Counter(words.as_buffer().to_pybytes().translate(LETTERS).split())
                total, seen = held[tuple(x.as_py() for x in group)]
                size -= len(seen)
                total.update(counts)
                seen.update(counts.keys())
                size += len(seen)
                if size > TERMS_HELD:
                    yield rows(held)
                    held.clear()
                    size = 0
        if held:
            yield rows(held)

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((text, "text"), (lang, "lang"), (source, "source"))])
    return named.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), three digits at a time to stay within 64 bits."""
    found, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compared(terms: DataFrame, groups: dict[str, tuple[list[str], np.ndarray, int]], top: int) -> DataFrame:
    """(lang, source, part, item, value): sums for pairs of sources and leading terms, as far as each task sees them."""
    shared = terms.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, best = {}, defaultdict(list)
        for batch in batches:
            langs, names, lists = batch.column(0).dictionary_encode(), batch.column(1), batch.column(2)
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                sources, n, v = shared.value[lang]
                rows = np.flatnonzero(langs.indices.to_numpy() == code)
                totals, place = np.append(n, n.sum()) + v, pa.array(sources)
                for start in range(0, len(rows), max(1, CELLS // len(sources))):
                    here = pa.array(rows[start : start + max(1, CELLS // len(sources))])
                    part, terms_here = lists.take(here), names.take(here)
                    flat = part.flatten()
                    row = np.repeat(np.arange(len(here)), np.diff(part.offsets.to_numpy()))
                    counts = np.zeros((len(here), len(sources) + 1), np.int64)
                    counts[row, pa.compute.index_in(flat.field("source"), place).to_numpy()] = flat.field("n").to_numpy()
                    counts[:, -1] = counts.sum(axis=1)
                    p = shares(counts + 1, totals)
                    for k, source in enumerate(sources):
                        value = differences(p[:, k : k + 1], p[:, :-1]).sum(axis=0)
                        sums[lang, source] = sums.get((lang, source), 0) + value
                        value = differences(p[:, k], p[:, -1])
                        more = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > p[:, -1]))
                        if len(more) > top:
                            least = np.partition(value[more], -top)[-top]
                            more = more[value[more] >= least]
                        found = zip((-value[more]).tolist(), (x.encode() for x in terms_here.take(pa.array(more)).to_pylist()))
                        best[lang, source] = sorted([*best[lang, source], *found])[:top]
        for (lang, source), values in sums.items():
            others = [(x, v) for x, v in zip(shared.value[lang][0], values.tolist()) if x != source]
            items = [("pair", x, v) for x, v in others] + [("term", x.decode(), -v) for v, x in best[lang, source]]
            if items:
                part, item, value = zip(*items)
                columns = [pa.array([lang] * len(items)), pa.array([source] * len(items)), pa.array(part), pa.array(item), pa.array(value, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    return terms.mapInArrow(run, "lang string, source string, part string, item string, value long")


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares a source with each other source of its language over
    all kept terms; part ``term`` lists up to ``top`` terms that the source uses
    more than its language does.  The largest value has rank 1.
    """
    # Dealt by term, so that sources of one term meet without another shuffle.
    counts = term_counts(docs, text, lang, source).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("docs").alias("docs"))
    terms = stored(terms.where((F.col("docs") >= least_docs) | (F.col("term") == "")).drop("docs"), "terms")
    entries = terms.select("lang", "term", F.inline("sources"))
    # One row for each source of a language, of which the result holds every pair.
    found = entries.groupBy("lang", "source").agg(F.sum("n").alias("n")).orderBy("lang", "source").collect()
    sizes = {r.lang: r.v for r in terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("v")).collect()}
    groups = {x: ([r.source for r in found if r.lang == x], np.array([r.n for r in found if r.lang == x], np.int64), v) for x, v in sizes.items()}

    rows = compared(terms.where("term != ''"), groups, top)
    bare = [(x, a, "pair", b, 0) for x, (sources, _, v) in groups.items() if v == 0 for a in sources for b in sources if a != b]
    rows = rows.union(docs.sparkSession.createDataFrame(bare, rows.schema)).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
