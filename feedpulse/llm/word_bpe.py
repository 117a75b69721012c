"""Byte-pair encoding and decoding with merges applied to many words at once.

The distinct words of a block of texts are laid out as symbols in one flat
array.  Each round looks all neighbouring pairs up by binary search over the
sorted pair keys of the merge table, finds the lowest rank in every word and
merges those pairs everywhere; finished words leave the array.

Works with tokenizer files whose model marks word ends, lower-cases and drops
white space.  Defined cases: null and empty texts have no ids; special tokens
written out in a text become their ids, as the file says; very long words only
take more rounds.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import free_name
from feedpulse.llm.words import gather, slices, split_words

NO_MERGE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """Vocabulary and merge table of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"] or ""
        self.size = len(vocab)
        self.inner = np.array([vocab[c] for c in byte_symbols()])
        self.final = np.array([vocab[c + end] for c in byte_symbols()])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])[order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in {**vocab, **self.special}.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.piece = regex.compile(pattern)
        self.rules = tokenizers.Tokenizer.from_file(path)
        self.byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.mark = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; ``word`` says which word each symbol belongs to."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            inside = word[:-1] == word[1:]
            rank = np.append(np.where(inside & (self.keys[at] == pair), self.ranks[at], NO_MERGE), NO_MERGE)
            starts = np.flatnonzero(np.append(True, ~inside))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            over = best == NO_MERGE
            done.append((word[over], symbols[over]))
            hit = np.flatnonzero((rank == best) & ~over)
            # In a run such as "aaa" the pairs overlap: every second one counts from its start.
            first = np.flatnonzero(np.append(True, np.diff(hit) != 1)) if len(hit) else hit
            place = np.arange(len(hit)) - np.repeat(first, np.diff(np.append(first, len(hit))))
            hit = hit[place % 2 == 0]
            symbols = symbols.copy()
            symbols[hit] = self.merged[at[hit]]
            over[hit + 1] = True
            symbols, word = symbols[~over], word[~over]
        word, symbols = (np.concatenate(x) if done else np.zeros(0, np.int64) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(word, kind="stable")
        return word[order], symbols[order]

    def split(self, text: str) -> list[str]:
        """Lower-cased pieces that merges stay within.

        Letters of scripts that Unicode still extends are classed by the
        tokenizers library itself, whose tables may be of another version.
        """
        if text.isascii():
            return self.piece.findall(text.lower())
        if max(text) < "\u0250":
            return self.piece.findall(unicodedata.normalize("NFC", text).lower())
        pieces = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, p)).decode() for p, _ in pieces]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and how many each word has."""
        pieces: dict[str, int] = {}
        uses: list[int] = []  # pieces in order; special tokens as -1 - id
        counts = np.zeros(len(words), np.int64)
        for k, w in enumerate(words):
            before, at = len(uses), 0
            marks = self.mark.finditer(w) if self.mark and "<" in w else ()
            for m in (*marks, None):
                part = w[at : m.start()] if m else w[at:]
                uses += [pieces.setdefault(p, len(pieces)) for p in self.split(part)]
                if m:
                    uses.append(-1 - self.special[m[0]])
                    at = m.end()
            counts[k] = len(uses) - before
        data = [p.encode() for p in pieces]
        length = np.fromiter(map(len, data), np.int64, len(data))
        flat = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[flat]
        symbols[np.cumsum(length) - 1] = self.final[flat[np.cumsum(length) - 1]] if len(data) else 0
        of_piece, ids = self.merge(symbols, np.repeat(np.arange(len(data)), length))
        sizes = np.bincount(of_piece, minlength=len(data))
        ids, sizes = np.append(ids, list(self.special.values())), np.append(sizes, np.ones(len(self.special), np.int64))
        place = {-1 - i: len(data) + k for k, i in enumerate(self.special.values())}
        uses_at = np.array([u if u >= 0 else place[u] for u in uses], np.int64)
        own = gather(ids, np.cumsum(sizes) - sizes, sizes, uses_at)
        per_word = np.add.reduceat(np.append(sizes[uses_at], 0), np.cumsum(counts) - counts) if len(words) else counts
        return own, np.where(counts > 0, per_word, 0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts in them plus the end."""
        codes, offsets, distinct = split_words(texts)
        ids, sizes = self.encode_words(distinct.to_pylist())
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return gather(ids, np.cumsum(sizes) - sizes, sizes, codes).astype("<u4"), ends[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids: token strings with a space between them."""
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.names.take(pa.array(ids)))
        return pc.binary_join(lists, " ")


@lru_cache(maxsize=2)
def loaded(path: str) -> WordBpe:
    return WordBpe(path)


def encoded(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of every text and the text that they decode to."""
    ids, decoded = free_name(docs, ids), free_name(docs, decoded)
    schema = docs.select("*", F.array(F.lit(0)).alias(ids), F.lit("").alias(decoded)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(tokenizer)
        for batch in batches:
            for start, part in slices(batch.column(batch.schema.get_field_index(text))):
                found, offsets = bpe.encode(part)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.astype(np.int32)))
                columns = [*batch.slice(start, len(part)).columns, lists, bpe.decode(found, offsets)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def digests(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count and SHA-256 of ids and of decoded text for every document.

    Digests are taken beside the encoder, so ids and text never leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(tokenizer)
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            for start, part in slices(batch.column(1)):
                ids, offsets = bpe.encode(part)
                texts = bpe.decode(ids, offsets)
                spans = list(zip(offsets[:-1], offsets[1:]))
                columns = [
                    batch.column(0).slice(start, len(part)),
                    pa.array(np.diff(offsets)),
                    pa.array([sha(ids[a:b]) for a, b in spans], pa.string()),
                    pa.array([sha(t.as_buffer()) for t in texts], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
