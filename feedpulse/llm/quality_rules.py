"""Document quality rules whose limits follow each language and source.

Every document is measured with built-in functions only.  KLL quantile
sketches of the measures are built per (language, source), merged upwards into
one per language and one overall, and turned into upper limits; a small joined
table of limits then decides on each document.  Nothing is fixed in advance
except how far above its group's usual range a document may lie.

Defined cases: a null or empty text has no words and fails the base rule; null
languages and sources form groups of their own; groups with few documents use
the limits of their language, then those of the whole table.  Extra columns
pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import free_name, stored

SPACE = "[\\x20\\x09-\\x0D]+"

# Measure -> the smallest distance above a group's median that counts as unusual.
MARGINS = {"symbol_share": 0.03, "mark_share": 0.03, "upper_share": 0.15, "repeat_share": 0.35, "dup_line_share": 0.4}


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash, and sorting puts equal ones side by
    side.  Texts with few distinct repeats look each window up among them;
    the others sort (hash, position) pairs, so no text costs quadratic time.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1))
    )
    twice = lambda ordered: F.array_distinct(F.filter(ordered, lambda h, k: h.eqNullSafe(F.get(ordered, k - 1))))

    def positions(x: Column) -> Column:
        by_hash = F.sort_array(F.transform(x["all"], lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        beside = lambda s: F.filter(s, lambda p, k: p["h"].eqNullSafe(F.get(s, k - 1)["h"]) | p["h"].eqNullSafe(F.get(s, k + 1)["h"]))
        few = F.filter(F.transform(x["all"], lambda h, i: F.when(F.array_contains(x["twice"], h), i)), lambda i: i.isNotNull())
        many = F.sort_array(F.transform(let(by_hash, beside), lambda p: p["i"]))
        return F.when(F.size(x["twice"]) <= 12, few).otherwise(many)

    def covered(x: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda acc, p: F.struct((acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n"), p.alias("last"))
        return F.when(F.size(x["twice"]) == 0, 0).otherwise(F.aggregate(positions(x), start, step)["n"])

    found = lambda w: let(F.struct(w.alias("all"), let(F.sort_array(w), twice).alias("twice")), covered)
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, found))


def measures(text: Column) -> Column:
    """All counts of one text as a struct; shares follow from them."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    spaced = F.trim(F.regexp_replace(text, SPACE, " "))

    def counts(x: Column) -> Column:
        words = x["words"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (x["chars"] - F.greatest(F.size(words) - 1, F.lit(0))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_marks"),
            F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_upper"),
        )

    split = lambda x: F.struct(F.array_remove(F.split(x, " "), "").alias("words"), F.char_length(x).alias("chars"))
    return let(let(spaced, split), counts)


def shares(m: Column) -> dict[str, Column]:
    """The measures that are compared with a group's limits."""
    chars, words = F.greatest(m["word_chars"], F.lit(1)), F.greatest(m["n_words"], F.lit(1))
    return {
        "symbol_share": m["n_symbols"] / chars,
        "mark_share": m["n_marks"] / chars,
        "upper_share": m["n_upper"] / chars,
        "repeat_share": m["n_repeat_words"] / words,
        "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }


def group_limits(measured: DataFrame, m: str, lang: str, source: str, spread: float, least_docs: int) -> DataFrame:
    """Upper limit of every share per (lang, source).

    The limit is the group's median plus ``spread`` times the distance from
    there to the upper quartile, and at least the margin of the measure.
    """
    values = shares(F.col(m))
    usable = measured.where(~base_failed(F.col(m)))
    groups = usable.groupBy(F.col(lang).alias("g_lang"), F.col(source).alias("g_source")).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(v).alias(k) for k, v in values.items()]
    )
    groups = stored(groups, "quality-sketches")

    def limits(sketches: DataFrame, *keys: str) -> DataFrame:
        at = lambda k, q: F.when(F.kll_sketch_get_n_double(k) > 0, F.kll_sketch_get_quantile_double(k, F.lit(q)))
        one = lambda k: at(k, 0.5) + F.greatest(F.lit(MARGINS[k]), spread * (at(k, 0.75) - at(k, 0.5)))
        return sketches.select(*keys, "n", F.struct(*[one(k).alias(k) for k in values]).alias("limits"))

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in values]]
    own = limits(groups, "g_lang", "g_source")
    by_lang = limits(groups.groupBy("g_lang").agg(*merged), "g_lang").select(
        F.col("g_lang").alias("l_lang"), F.col("n").alias("l_n"), F.col("limits").alias("l_limits")
    )
    overall = limits(groups.agg(*merged)).first()["limits"]  # one row of a few numbers
    return (
        own.join(by_lang, F.col("g_lang").eqNullSafe(F.col("l_lang")))
        .select(
            "g_lang",
            "g_source",
            F.when(F.col("n") >= least_docs, F.col("limits"))
            .when(F.col("l_n") >= least_docs, F.col("l_limits"))
            .otherwise(F.struct(*[F.lit(overall[k]).cast("double").alias(k) for k in values]))
            .alias("g_limits"),
        )
    )


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly repetition."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def judge(measured: DataFrame, m: str, lang: str = "lang", source: str = "source", spread: float = 8.0, least_docs: int = 100) -> tuple[DataFrame, str]:
    """Add a boolean verdict to rows measured in column ``m``; returns its name too.

    ``spread`` scales the distance from median to upper quartile, ``least_docs``
    is the size from which a group has limits of its own.
    """
    kept = free_name(measured, "kept")
    measured = stored(measured, "quality-measures")
    limits = group_limits(measured, m, lang, source, spread, least_docs)
    g = {c: free_name(measured, c) for c in limits.columns}
    limits = limits.withColumnsRenamed(g)
    within = F.lit(True)
    for k, v in shares(F.col(m)).items():
        within = within & (v <= F.col(g["g_limits"])[k])
    same = measured[lang].eqNullSafe(F.col(g["g_lang"])) & measured[source].eqNullSafe(F.col(g["g_source"]))
    judged = measured.join(limits, same, "left").withColumn(kept, ~base_failed(F.col(m)) & F.coalesce(within, F.lit(False)))
    return judged.drop(*g.values()), kept


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of counts and verdicts per document."""
    judged, kept = judge(docs.select(F.col(doc_id).alias("doc_id"), "lang", "source", measures(F.col(text)).alias("m")), "m")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col("m")[c].alias(c) for c in counts], base_failed(F.col("m")).alias("base_failed"), F.col(kept).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns."""
    m = free_name(docs, "measures")
    judged, kept = judge(docs.withColumn(m, measures(F.col(text))), m)
    return judged.where(F.col(kept)).select(*docs.columns)
