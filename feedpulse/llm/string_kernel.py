"""Language of texts by a string kernel.

Two texts are as alike as the runs of one to three characters that occur in
both, whatever their number, relative to those in each (a blended-spectrum
presence kernel).  A bounded sample of training texts serves as landmarks;
kernel ridge regression, one language against the rest, is fitted on the
likeness of a larger bounded sample to them.

Characters other than letters are one blank.  Only runs that occur in a landmark
are compared, and letters beyond the ``LETTERS`` most usual are one letter.

Defined cases: null texts and texts without a letter are ``und`` with score 0,
and so is everything where no training text has a language and a letter; equal
scores go to the first language in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.storage import stored
from feedpulse.llm.words import slices

LONGEST, LETTERS = 3, 200
TOGETHER = 128  # texts scored in one matrix product


BOUND = 0x10FFFF  # stands between texts; no text holds this code point


@dataclass
class Kernel:
    """The runs that texts are compared by, and weights to turn those of a text into scores."""

    letters: np.ndarray  # number of every code point
    runs: np.ndarray  # numbers of the known runs
    weights: np.ndarray  # one row for each known run

    def scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Scores of all texts, many in each matrix product."""
        base = int(self.letters.max()) + 1
        places = np.full(base**LONGEST, len(self.runs), np.int32)
        places[self.runs] = np.arange(len(self.runs))
        for start in range(0, len(texts), TOGETHER):
            part = pc.utf8_lower(texts.slice(start, TOGETHER)).to_pylist()
            points = np.frombuffer("".join(f"{chr(BOUND)} {x} " for x in part).encode("utf-32-le", "replace"), "<u4")
            row = np.repeat(np.arange(len(part)), [len(x) + 3 for x in part])
            held = np.zeros((len(part), len(self.runs) + 1), np.float32)
            for a in range(0, len(points), 1_000_000):
                codes = self.letters[points[a : a + 1_000_000 + LONGEST - 1]].astype(np.int32)
                for run in run_numbers(codes, base):
                    held[row[a : a + len(run)], places[run]] = 1
            held = held[:, :-1]
            yield held @ self.weights / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def run_numbers(codes: np.ndarray, base: int) -> Iterator[np.ndarray]:
    """The number of the run that starts at each place, for each length.

    Letters and blanks count from 1, so runs of different lengths differ.
    """
    number = codes
    yield number
    for _ in range(1, LONGEST):
        codes = codes[1:]
        number = number[:-1] * base + codes
        yield number


def letter_runs(text: str) -> set[str]:
    """All runs of up to ``LONGEST`` characters in a lower-case text."""
    plain = "".join(c if c.isalpha() else " " for c in f" {text} ")
    return {plain[i : i + n] for n in range(1, LONGEST + 1) for i in range(len(plain) - n + 1)}


def landmark_kernel(landmarks: DataFrame) -> Kernel:
    """A kernel whose scores are the likenesses to the texts of ``landmarks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in pc.utf8_lower(batch.column(0)).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([sorted(letter_runs(text))])], ["runs"])

    # As many rows as landmarks, each with the distinct runs of one text.
    held = sorted(r.runs for r in landmarks.mapInArrow(run, "runs array<string>").collect())
    usual = Counter(x for runs in held for x in runs if len(x) == 1 and x != " ")
    known = sorted(usual, key=lambda c: (-usual[c], c))[:LETTERS]
    letters = np.fromiter((1 + chr(c).isalpha() for c in range(BOUND + 1)), np.uint8, BOUND + 1)
    letters[[ord(c) for c in known]] = np.arange(3, len(known) + 3)
    letters[BOUND] = 0
    base = int(letters.max()) + 1
    numbers = []
    for runs in held:
        codes = letters[np.frombuffer("".join(x.ljust(LONGEST, chr(BOUND)) for x in runs).encode("utf-32-le"), "<u4")].reshape(-1, LONGEST).astype(np.int64)
        number = np.zeros(len(codes), np.int64)
        for k in range(LONGEST):
            number = np.where(codes[:, k] > 0, number * base + codes[:, k], number)
        numbers.append(np.unique(number))
    runs = np.unique(np.concatenate(numbers))
    weights = np.zeros((len(runs), len(held)), np.float32)
    for k, number in enumerate(numbers):
        weights[np.searchsorted(runs, number), k] = len(number) ** -0.5
    return Kernel(letters, runs, weights)


def sampled(train: DataFrame, per_language: int) -> DataFrame:
    """(lang, text, place) of up to ``per_language`` different texts of each language, in the order of their hashes."""
    train = train.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("mark", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("mark")
    chosen = train.select("lang", "mark").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    # Stored, so that Spark knows how few they are before it reads the texts.
    return train.join(stored(chosen, "chosen-texts"), ["lang", "mark"]).dropDuplicates(["lang", "mark"]).select("lang", "text", "place")


def fit_languages(train: DataFrame, landmarks: int = 40, per_language: int = 400, penalty: float = 0.1) -> tuple[list[str], Kernel | None]:
    """The languages of ``train`` (text, lang) and a kernel that scores them.

    Learns from ``per_language`` texts of each language, of which ``landmarks``
    are the texts that all others are compared with.
    """
    sample = stored(sampled(train, per_language), "language-sample")
    if sample.isEmpty():
        return [], None
    kernel = landmark_kernel(sample.where(F.col("place") <= landmarks).select("text"))
    shared = sample.sparkSession.sparkContext.broadcast(kernel)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                alike = np.concatenate(list(shared.value.scores(texts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(list(alike))], ["lang", "alike"])

    # At most ``per_language`` rows for each language.
    rows = sorted(sample.select("lang", "text").mapInArrow(run, "lang string, alike array<float>").collect())
    languages = sorted({r.lang for r in rows})
    alike = np.array([r.alike for r in rows], float)
    wanted = np.array([[1.0 if r.lang == x else -1.0 for x in languages] for r in rows])
    among = (kernel.weights.T @ kernel.weights).astype(float)
    # The landmarks stand for the whole kernel matrix, whose penalty is taken between them.
    system = alike.T @ alike + penalty * among + 1e-6 * np.eye(len(among))
    pull = np.linalg.solve(system, alike.T @ wanted)
    # A sum over landmarks of weighted likenesses is one weight for each run.
    kernel.weights = (kernel.weights @ pull).astype(np.float32)
    return languages, kernel


def with_language(docs: DataFrame, held_out: Column, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", **options) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learned from those not held out."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    languages, kernel = fit_languages(rows.where(~F.col("held_out")).select("text", "lang"), **options)
    shared = docs.sparkSession.sparkContext.broadcast((languages, kernel))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, kernel = shared.value
        names = pa.array([*languages, "und"])
        for batch in batches:
            for start, texts in slices(batch.column(2)):
                best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
                lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                if languages and lettered.any():
                    margins = np.concatenate(list(kernel.scores(texts.filter(pa.array(lettered))))).astype(float)
                    odds = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
                    best[lettered], score[lettered] = margins.argmax(axis=1), 1 / odds.sum(axis=1)
                columns = [batch.column(k).slice(start, len(texts)) for k in range(2)]
                yield pa.RecordBatch.from_arrays([*columns, names.take(pa.array(best)), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "text").mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
