"""Mixing documents so that domains reach target shares of all tokens.

A word-evidence classifier is fitted on labelled documents and gives every
document a soft membership in each domain.  A document's rate is its expected
number of copies.  Rates start at one and follow projected gradient steps on
the squared distance between the expected tokens of each domain and its
target; after each step they are set to zero where they fell below.  The
gradient depends on a document only through its memberships, so a few numbers
per step describe all rates, and each step is one aggregation in Spark.

Domains with a weight share out the tokens that they hold together, so one may
shrink while another grows by repeating documents.  If the targets cannot be
reached, for instance because nothing belongs to a domain, a warning names the
shares that were.

Defined cases: null and empty texts have no tokens and the domains' usual
shares as membership; labels without a document are ignored; without labelled
documents all domains are equally likely; without any weight every rate is zero.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import free_name, stored
from feedpulse.llm.words import slices, split_words


@dataclass
class DomainModel:
    """Log share of each domain and the evidence that single words add to it."""

    domains: list[str]
    prior: np.ndarray
    words: dict[str, int]
    evidence: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, domains: list[str], doc_id: str, text: str, max_docs: int) -> DataFrame:
    """(text, domain) of about ``max_docs`` labelled documents, drawn by a hash of their id before any text is read."""
    labels = labels.select("doc_id", "domain").where(F.col("domain").isin(domains))
    share = max_docs / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64(F.lit("labels"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else labels
    drawn = stored(drawn, "drawn-labels")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return stored(texts.join(drawn, "doc_id").select("text", "domain"), "labelled-texts")


def fit_domains(sample: DataFrame, domains: list[str], max_words: int = 20_000) -> DomainModel:
    """Learn which words tell the domains of ``sample`` (text, domain) apart.

    Keeps at most ``max_words`` words whose spread over the domains is no chance
    (a likelihood ratio statistic over 30).
    """
    found = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().collect()}
    total = np.array([found.get(d, 0) for d in domains], float)
    prior = np.log((total + 1) / (total + 1).sum())
    words = F.explode(F.array_distinct(F.split(F.lower("text"), "[\\x20\\x09-\\x0D]+"))).alias("word")
    counts = sample.select("domain", words).groupBy("word").agg(*[F.count_if(F.col("domain") == d).cast("double").alias(f"d{k}") for k, d in enumerate(domains)])
    seen = sum((F.col(f"d{k}") for k in range(len(domains))), F.lit(0.0))
    ratio = F.lit(0.0)
    for k, n in enumerate(total):
        share = (n + 1) / (total + 1).sum()
        ratio = ratio + F.when(F.col(f"d{k}") > 0, 2 * F.col(f"d{k}") * F.log(F.col(f"d{k}") / (seen * share))).otherwise(0)
    told = counts.where("word != ''").withColumn("ratio", ratio).where("ratio > 30").orderBy(F.desc("ratio"), "word").limit(max_words).collect()
    table = np.array([[r[f"d{k}"] for k in range(len(domains))] for r in told]).reshape(-1, len(domains))
    # A domain with few documents is taken to use words like the rest until it shows otherwise.
    usual = table.sum(axis=1, keepdims=True) / max(total.sum(), 1)
    evidence = np.log((table + 5 * usual) / (total + 5))
    model = DomainModel(domains, prior, {r["word"]: k for k, r in enumerate(told)}, evidence - evidence.mean(axis=1, keepdims=True))
    # Words that are missing tell something too: shift the start until memberships add up to the known shares.
    found = memberships(sample.select("text"), model, "text", "n", "shares").select("shares").toArrow()["shares"].combine_chunks()
    score = np.log(np.maximum(found.flatten().to_numpy().reshape(-1, len(domains)), 1e-300))
    for _ in range(100 if len(score) else 0):
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        shift = prior - np.log((odds / odds.sum(axis=1, keepdims=True)).mean(axis=0) + 1e-9)
        score, model.prior = score + shift, model.prior + shift
    return model


def memberships(docs: DataFrame, model: DomainModel, text: str, tokens: str, shares: str) -> DataFrame:
    """``docs`` plus the number of words and an array with the probability of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("*", F.lit(0).cast("long").alias(tokens), F.array(F.lit(0.0)).alias(shares)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        k = len(model.domains)
        for batch in batches:
            for start, part in slices(batch.column(batch.schema.get_field_index(text))):
                codes, offsets, words = split_words(part, lower=True)
                known = np.array([model.words.get(w, -1) for w in words.to_pylist()] + [-1])[codes]
                doc = np.repeat(np.arange(len(part)), np.diff(offsets))[known >= 0]
                once = np.unique(doc * (len(model.words) + 1) + known[known >= 0])
                score = np.tile(model.prior, (len(part), 1))
                np.add.at(score, once // (len(model.words) + 1), model.evidence[once % (len(model.words) + 1)])
                odds = np.exp(score - score.max(axis=1, keepdims=True))
                flat = pa.array((odds / odds.sum(axis=1, keepdims=True)).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, k), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(part)).columns, pa.array(np.diff(offsets)), lists], schema.names)

    return docs.mapInArrow(run, schema)


def rate(shares: str, steps: list[np.ndarray]) -> Column:
    """The rate of a document after all gradient steps."""
    found = F.lit(1.0)
    for step in steps:
        push = sum((F.col(shares)[k] * float(c) for k, c in enumerate(step)), F.lit(0.0))
        found = F.greatest(F.lit(0.0), found + push)
    return found


def fit_rates(docs: DataFrame, tokens: str, shares: str, weights: dict[str, float], most_steps: int = 30, close: float = 0.002) -> list[np.ndarray]:
    """Gradient steps, one number for each domain, after which ``rate`` meets the targets.

    They are met when the domains' tokens are off by no more than the share
    ``close`` of all wanted tokens.  A step that removes less than a tenth of
    what is missing is the last: the rest comes from documents that belong to
    several domains.
    """
    target = np.array(list(weights.values()), float)
    if not target.any():
        return [np.full(len(target), -1.0)]
    held = lambda steps: np.array([x or 0 for x in docs.agg(*[F.sum(F.col(tokens) * F.col(shares)[k] * rate(shares, steps)) for k in range(len(target))]).first()], float)
    present = now = held([])
    wanted = target / target.sum() * present[target > 0].sum()
    missing, before, steps = np.abs(wanted - now).sum(), np.inf, []
    while missing > close * wanted.sum() and missing < 0.9 * before and len(steps) < most_steps:
        # Dividing by a domain's tokens bounds each step, also for a domain that hardly occurs.
        steps.append((wanted - now) / np.maximum(np.maximum(present, now), 1))
        now = held(steps)
        missing, before = np.abs(wanted - now).sum(), missing
    if missing > close * wanted.sum():
        reached = ", ".join(f"{d} {x:.3f} of {t:.3f}" for d, x, t in zip(weights, now / max(now.sum(), 1), target / target.sum()))
        warnings.warn(f"target shares not reached: {reached}", stacklevel=3)
    return steps


def fitted(docs: DataFrame, labels: DataFrame, weights: dict[str, float], doc_id: str, text: str, max_docs: int, *kept: str) -> tuple[DomainModel, DataFrame, list[np.ndarray]]:
    """A classifier, (<kept>, n_tokens, memberships) of all documents, and the steps to their rates."""
    model = fit_domains(labelled_sample(docs, labels, list(weights), doc_id, text, max_docs), list(weights))
    texts = docs.select(*[F.col(c).alias(f"own_{c}") for c in kept], F.col(text).alias("text"))
    found = memberships(texts, model, "text", "n_tokens", "memberships").drop("text")
    found = stored(found, "memberships")
    return model, found, fit_rates(found, "n_tokens", "memberships", weights)


def document_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], doc_id: str = "doc_id", text: str = "text", max_docs: int = 20_000) -> DataFrame:
    """(doc_id, n_tokens, memberships, rate) of every document.

    ``labels`` has (doc_id, domain), of which about ``max_docs`` are learned
    from; ``weights`` are the target shares of their tokens.
    """
    _, found, steps = fitted(docs, labels, weights, doc_id, text, max_docs, doc_id)
    return found.withColumn("rate", rate("memberships", steps)).withColumnRenamed(f"own_{doc_id}", "doc_id")


def label_domains(labels: DataFrame) -> DataFrame:
    """Clean, junk and toxic documents from quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


WEIGHTS = {"clean": 1.0, "junk": 0.0, "toxic": 0.0}


def mixed(
    docs: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None, doc_id: str = "doc_id", text: str = "text", max_docs: int = 20_000, settle: float = 0.1
) -> DataFrame:
    """The documents of ``docs``, each as often as its rate says.

    Chance, fixed by the document's id and text, decides on fractions of a copy.
    Rates within ``settle`` of a whole number count as that number, so that no
    document is dropped or repeated to even out a small difference.
    """
    model, _, steps = fitted(docs, label_domains(labels), weights or WEIGHTS, doc_id, text, max_docs)
    names = [free_name(docs, n) for n in ("n_tokens", "memberships", "copies")]
    chance = F.pmod(F.xxhash64(F.lit("mix"), doc_id, text), F.lit(1_000_000)) / 1_000_000
    found = rate(names[1], steps)
    copies = F.when(F.abs(found - F.rint(found)) <= settle, F.rint(found)).otherwise(F.floor(found + chance)).cast("int")
    # Texts are classified again rather than stored with their memberships.
    rows = memberships(docs, model, text, *names[:2]).withColumn(names[2], copies).where(F.col(names[2]) > 0)
    again = F.explode(F.array_repeat(F.lit(0), F.col(names[2])))
    return rows.select(*docs.columns, again.alias(free_name(rows, "copy"))).select(*docs.columns)
