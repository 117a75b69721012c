"""Token counts of texts without building a single token.

A trie of the vocabulary carries, for every node, the node to go on from when
no longer match exists (its failure link) and how many tokens are complete by
then.  One pass over a word's bytes thus counts the pieces that greedy
longest-match splitting would give.  The distinct words of a block of texts
step through the automaton together.

The vocabulary must hold every single byte, so each word can be split.
Defined cases: null and empty texts count zero.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedpulse.llm.storage import free_name
from feedpulse.llm.words import slices, split_words


class PieceAutomaton:
    def __init__(self, vocabulary: set[bytes]):
        step: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in step[node]:
                    step[node][byte] = len(step)
                    step.append({})
                    ends.append(False)
                node = step[node][byte]
            ends[node] = True
        if len(step[0]) != 256 or not all(ends[n] for n in step[0].values()):
            raise ValueError("the vocabulary must hold all 256 single bytes")
        link, popped = [-1] * len(step), [0] * len(step)
        queue = [0]
        for node in queue:
            for byte, child in step[node].items():
                queue.append(child)
                if ends[child]:
                    link[child], popped[child] = 0, 1
                    continue
                at, count = link[node], popped[node]
                while byte not in step[at]:
                    at, count = link[at], count + popped[at]
                link[child], popped[child] = step[at][byte], count
        rest = [0] * len(step)  # tokens still due when the word ends at a node
        for node in queue[1:]:
            rest[node] = popped[node] + rest[link[node]]
        edges = sorted((node << 8 | byte, child) for node, s in enumerate(step) for byte, child in s.items())
        self.keys, self.children = (np.array(x, np.int64) for x in zip(*edges))
        self.link, self.popped, self.rest = (np.array(x, np.int64) for x in (link, popped, rest))

    def count(self, words: pa.Array) -> np.ndarray:
        """Number of greedy pieces of each word."""
        data = words.cast(pa.large_binary())
        starts = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
        flat = np.frombuffer(data.buffers()[2] or b"", np.uint8)
        order = np.argsort(-np.diff(starts), kind="stable")
        start, length = starts[:-1][order], np.diff(starts)[order]
        node, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for k in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -k, "left"))  # words longer than k come first
            byte, open_ = flat[start[:live] + k].astype(np.int64), np.arange(live)
            while len(open_):
                wanted = node[open_] << 8 | byte[open_]
                at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                hit = self.keys[at] == wanted
                node[open_[hit]] = self.children[at[hit]]
                open_ = open_[~hit]
                total[open_] += self.popped[node[open_]]
                node[open_] = self.link[node[open_]]
        result = np.zeros(len(order), np.int64)
        result[order] = total + self.rest[node]
        return result


@lru_cache(maxsize=2)
def loaded(path: str) -> PieceAutomaton:
    """Automaton of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return PieceAutomaton({base64.b64decode(line.split()[0]) for line in f if line.strip()})


def counted(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus the number of words and of pieces."""
    rest = docs.drop(text)
    names = [free_name(rest, "n_words"), free_name(rest, "n_pieces")]
    own_columns, schema = rest.columns, StructType(list(rest.schema))
    for name in names:
        schema = schema.add(name, "long", False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = loaded(vocabulary)
        for batch in batches:
            for start, part in slices(batch.column(batch.num_columns - 1)):
                codes, offsets, words = split_words(part)
                ends = np.concatenate([[0], np.cumsum(automaton.count(words)[codes])])[offsets]
                own = batch.slice(start, len(part)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(offsets)), pa.array(np.diff(ends))], schema.names)

    return docs.select(*own_columns, text).mapInArrow(run, schema)
