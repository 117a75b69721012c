"""Compressed blocks of token ids: an adaptive context-mixing range coder.

The ids of a block are cut into equal lanes that numpy codes side by side while
all lanes share one model.  For each id the model first asks whether it is the
one that followed the last two ids before (order 2) or the last id (order 1);
how often such predictions have been right sets their weights.  Otherwise the
id is coded by how frequent it is in the block so far (order 0).

Every block starts from an empty model and carries a checksum, so it can be
read alone and damage is found.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = b"idb1"
HEADER = struct.Struct("<4sIII")
LANES, LANE_IDS = 8192, 256
N_IDS = 1 << 16
ID_BITS, CHOICE_BITS = 20, 12
TOP, LEAST, MASK = np.uint64(1 << 32), np.uint64(1 << 26), np.uint64((1 << 48) - 1)
WORD = np.uint64(16)


class Model:
    """What the ids so far say about the next one."""

    def __init__(self) -> None:
        # Small numbers keep these tables, which are read at random, in the processor's cache.
        self.follow1, self.trust1 = np.zeros(N_IDS, np.uint16), np.zeros(N_IDS, np.uint8)
        self.follow2, self.trust2 = np.zeros(1 << 18, np.uint16), np.zeros(1 << 18, np.uint8)
        self.right = np.ones((16, 3), np.int64)
        self.counts = np.zeros(N_IDS, np.int64)
        self.steps = 0
        self.spread()

    def spread(self) -> None:
        """Share the range of the order-0 code out among all ids."""
        size = 1 + self.counts * ((1 << ID_BITS) - N_IDS) // max(1, self.counts.sum())
        self.size, self.start = size.astype(np.uint64), (np.cumsum(size) - size).astype(np.uint64)
        self.id_at = None

    def ids_at(self, place: np.ndarray) -> np.ndarray:
        """The ids whose share of the range holds each place; only readers ask for them."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(N_IDS, dtype=np.uint16), self.size.astype(np.int64))
        return self.id_at[np.minimum(place, len(self.id_at) - 1)]

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        self.last, self.pair = last, (last * 40_503 ^ before * 30_011) & ((1 << 18) - 1)
        self.guess1, self.guess2 = self.follow1[last], self.follow2[self.pair]
        self.sure1, self.sure2 = self.trust1[last], self.trust2[self.pair]
        self.kind = (self.sure2 * 4 + self.sure1).astype(np.int64)
        ends = np.cumsum(self.right, axis=1)
        # At least one part in 2**CHOICE_BITS for each choice.
        ends = ends * ((1 << CHOICE_BITS) - 3) // ends[:, -1:] + np.arange(1, 4)
        self.ends = np.concatenate([np.zeros((16, 1), np.int64), ends], axis=1)

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.right += np.bincount(self.kind * 3 + choice, minlength=48).reshape(16, 3)
        first = (self.follow1, self.trust1, self.last, self.guess1, self.sure1)
        second = (self.follow2, self.trust2, self.pair, self.guess2, self.sure2)
        for follow, trust, at, guess, sure in (first, second):
            trust[at] = np.minimum(sure + 1, 3) * (guess == ids)
            follow[at] = ids
        np.add.at(self.counts, ids, 1)
        self.steps += 1
        if self.steps % 32 == 0 or self.steps & (self.steps - 1) == 0:
            self.spread()


def shifts(low: np.ndarray, width: np.ndarray) -> Iterator[np.ndarray]:
    """Lanes whose leading word is settled, as often as there are any; narrows and shifts them."""
    open_ = np.arange(len(low))
    while len(open_):
        a, w = low[open_], width[open_]
        settled = (a ^ (a + w - np.uint64(1))) < TOP
        out = np.flatnonzero(settled | (w < LEAST))
        open_ = open_[out]
        if len(open_):
            yield open_
            a = a[out]
            w = np.where(settled[out], w[out], LEAST - (a & (LEAST - np.uint64(1))))
            low[open_], width[open_] = (a << WORD) & MASK, w << WORD


def encode(ids: np.ndarray) -> bytes:
    """One self-contained block."""
    lanes = int(min(LANES, len(ids) // LANE_IDS + 1))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, MASK)
    words, owners = [], []

    def put(at: np.ndarray, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        part = width[at] >> np.uint64(bits)
        a, w = low[at] + part * start.astype(np.uint64), part * size.astype(np.uint64)
        for out in shifts(a, w):
            words.append((a[out] >> np.uint64(32)).astype("<u2"))
            owners.append(at[out].astype(np.uint16))
        low[at], width[at] = a, w

    model, everyone = Model(), np.arange(lanes)
    last = before = np.zeros(lanes, np.int64)
    for now in table:
        model.predict(last, before)
        choice = np.where(now == model.guess2, 0, np.where(now == model.guess1, 1, 2))
        start = model.ends[model.kind, choice]
        put(everyone, start, model.ends[model.kind, choice + 1] - start, CHOICE_BITS)
        rest = np.flatnonzero(choice == 2)
        put(rest, model.start[now[rest]], model.size[now[rest]], ID_BITS)
        model.learn(now, choice)
        last, before = now, last
    for shift in (32, 16, 0):
        words.append((low >> np.uint64(shift)).astype("<u2"))
        owners.append(everyone.astype(np.uint16))
    owner = np.concatenate(owners)
    sizes = np.bincount(owner, minlength=lanes).astype("<u4")
    data = np.concatenate(words)[np.argsort(owner, kind="stable")]
    return HEADER.pack(MAGIC, len(ids), lanes, zlib.crc32(ids.astype("<u4").tobytes())) + sizes.tobytes() + data.tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    magic, n, lanes, checksum = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of ids")
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    # A damaged block may ask for words beyond its end: they read as zero.
    data = np.append(np.frombuffer(block, "<u2", offset=HEADER.size + 4 * lanes), [0]).astype(np.uint64)
    next_word = np.cumsum(sizes) - sizes
    low, width, code = np.zeros(lanes, np.uint64), np.full(lanes, MASK), np.zeros(lanes, np.uint64)

    def take(at: np.ndarray) -> np.ndarray:
        found = data[np.minimum(next_word[at], len(data) - 1)]
        next_word[at] += 1
        return found

    everyone = np.arange(lanes)
    for _ in range(3):
        code = code << WORD | take(everyone)

    def value(at: np.ndarray, bits: int) -> np.ndarray:
        return np.minimum((code[at] - low[at]) // (width[at] >> np.uint64(bits)), np.uint64((1 << bits) - 1)).astype(np.int64)

    def drop(at: np.ndarray, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        part = width[at] >> np.uint64(bits)
        a, w = low[at] + part * start.astype(np.uint64), part * size.astype(np.uint64)
        for out in shifts(a, w):
            code[at[out]] = (code[at[out]] << WORD) & MASK | take(at[out])
        low[at], width[at] = a, w

    steps = -(-n // lanes)
    table = np.zeros((steps, lanes), np.int64)
    model = Model()
    last = before = np.zeros(lanes, np.int64)
    for k in range(steps):
        model.predict(last, before)
        found = value(everyone, CHOICE_BITS)
        choice = (found >= model.ends[model.kind, 1]).astype(np.int64) + (found >= model.ends[model.kind, 2])
        start = model.ends[model.kind, choice]
        drop(everyone, start, model.ends[model.kind, choice + 1] - start, CHOICE_BITS)
        now = np.where(choice == 0, model.guess2, model.guess1).astype(np.int64)
        rest = np.flatnonzero(choice == 2)
        now[rest] = model.ids_at(value(rest, ID_BITS))
        drop(rest, model.start[now[rest]], model.size[now[rest]], ID_BITS)
        model.learn(now, choice)
        table[k] = now
        last, before = now, last
    ids = table.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("damaged block: checksum does not match")
    return ids
