"""Documents as files of compressed token ids, and back.

Documents are sorted by id over all files.  Each row of a file is one block of
whole documents coded by ``id_coder``, with the ids and lengths of its
documents beside it, so a reader can start anywhere.

Defined cases: a null or empty text holds only the end id; a document longer
than a block has a larger one of its own; ids must be under 65,536.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.id_coder import N_IDS, decode, encode
from feedpulse.llm.words import gather, slices

BLOCK_IDS = 2_000_000
PART_BYTES = 32_000_000  # text in one file
SLICE_BYTES = 2_000_000  # text that is encoded at a time
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Where a space lies inside a run of white space, a cut before it would change the tokens.
UNCUT = f"{SPACE} ({SPACE}|$)"
# A token never holds a letter or digit and the sign after it; the bar is left out, as special tokens hold it.
SIGN = r"([0-9A-Za-z])([!-/:-@\[-`{}~])"
# Pieces that keep their tokens when each stands on a line of its own.
PLAIN = r"^ ?[^|\s\x0b\x1c-\x1f\x{85}\p{Z}]+$"


@lru_cache(maxsize=2)
def loaded(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def strings(texts: pa.Array) -> list[str]:
    """As ``to_pylist``, but without an Arrow object for each text."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def piece_ids(tokenizer: Tokenizer, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all pieces, and where those of each piece start and how many they are."""
    plain = pc.match_substring_regex(pieces, PLAIN)
    # What the tokenizer returns is far larger than the ids, so only a few texts are encoded at a time.
    groups = lambda texts, n: (texts[k : k + n] for k in range(0, len(texts), n))
    encode_all = lambda texts: [np.array(e.ids, np.int64) for some in groups(texts, 16) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
    lines, others = strings(pieces.filter(plain)), encode_all(strings(pieces.filter(pc.invert(plain))))
    line_end = tokenizer.encode("\n", add_special_tokens=False).ids[0]
    flat = np.concatenate([np.zeros(0, np.int64), *encode_all(["\n".join(lines[k : k + 1000]) + "\n" for k in range(0, len(lines), 1000)])])
    ends = np.flatnonzero(flat == line_end)
    size = np.fromiter(map(len, others), np.int64, len(others))
    plain = plain.to_numpy(zero_copy_only=False)
    starts, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
    starts[plain], sizes[plain] = np.append(0, ends + 1)[:-1], np.diff(ends, prepend=-1) - 1
    starts[~plain], sizes[~plain] = len(flat) + np.cumsum(size) - size, size
    return np.concatenate([flat, *others]), starts, sizes


class Pieces:
    """The ids of every piece met so far."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.place_of = tokenizer, {}
        self.ids, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct ``pieces`` stands; new ones are encoded first."""
        # A lookup costs as much as the pieces asked for, however many are known.
        known, place_of = len(self.place_of), self.place_of
        found = np.array([place_of.setdefault(piece, len(place_of)) for piece in strings(pieces)], np.int64)
        ids, starts, sizes = piece_ids(self.tokenizer, pieces.filter(pa.array(found >= known)))
        self.starts, self.sizes = np.append(self.starts, starts + len(self.ids)), np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids)
        return found


def token_ids(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and how many each text has.

    Byte-level tokens never reach across the start of a space between words, nor
    from a word into the sign that follows, so every distinct piece is encoded once.
    """
    # A private-use character that none of the texts holds marks the cuts; without one, texts stay whole.
    mark = next((c for c in map(chr, range(0xE000, 0xF8FF)) if not pc.any(pc.match_substring(texts, c)).as_py()), None)
    if mark:
        cut = pc.replace_substring_regex(pc.replace_substring(texts, " ", mark + " "), SIGN, rf"\1{mark}\2")
        lists = pc.split_pattern(pc.if_else(pc.match_substring_regex(texts, UNCUT), texts, cut), mark)
    else:
        lists = pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
    words = lists.flatten().dictionary_encode()
    which = pieces.places(words.dictionary)[words.indices.to_numpy()]
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    ends = np.concatenate([[0], np.cumsum(pieces.sizes[which])])[offsets]
    return gather(pieces.ids, pieces.starts, pieces.sizes, which), np.diff(ends)


def write_ids(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the blocks to ``path``."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    names = ["part", "block", "doc_ids", "lengths", "n_ids", "ids"]
    schema = pa.schema(zip(names, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, block = Pieces(loaded(tokenizer)), TaskContext.get().partitionId(), 0
        names_held, sizes_held, held, n_held = [], [], [], 0

        def closed() -> pa.RecordBatch:
            row = (part, block, np.concatenate(names_held).tolist(), np.concatenate(sizes_held).tolist(), n_held, encode(np.concatenate(held)))
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

        for batch in batches:
            for start, texts in slices(batch.column(1), SLICE_BYTES):
                ids, sizes = token_ids(pieces, texts.cast(pa.string()))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                if ids.max(initial=0) >= N_IDS:
                    raise ValueError(f"token ids must be under {N_IDS}")
                held.append(ids.astype(np.uint16))
                names_held.append(batch.column(0).slice(start, len(texts)).to_numpy(zero_copy_only=False))
                sizes_held.append(sizes + 1)
                n_held += len(held[-1])
                if n_held >= BLOCK_IDS:
                    yield closed()
                    names_held, sizes_held, held, n_held, block = [], [], [], 0, block + 1
        if held:
            yield closed()

    ordered = docs.repartitionByRange(size // PART_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "part long, block long, doc_ids array<long>, lengths array<long>, n_ids long, ids binary").write.parquet(path)


def read_ids(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in files written by ``write_ids``."""
    return with_starts(blocks, "ids array<long>", lambda ids, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int64())))


def read_digests(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): as ``read_ids``, with a checksum instead of the ids."""
    check = lambda ids, cuts: pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())
    return with_starts(blocks, "ids_crc32 long", check).select("doc_id", "start", "n_tokens", "ids_crc32")


def with_starts(blocks: DataFrame, column: str, make) -> DataFrame:
    # One number for each file part is summed on the driver; blocks are summed within their part.
    totals, before = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect(), []
    for k, row in enumerate(totals):
        before.append((row.part, before[k - 1][1] + totals[k - 1].n if k else 0))
    parts = blocks.sparkSession.createDataFrame(before, "part long, part_start long")
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("block_start")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("part_start") + F.col("block_start")).alias("before"))
    name = column.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, cuts = decode(row["ids"]), np.concatenate([[0], np.cumsum(row["lengths"])])
                own = [pa.array(x, pa.int64()) for x in (row["doc_ids"], row["before"] + cuts[:-1], row["lengths"])]
                yield pa.RecordBatch.from_arrays([*own, make(ids, cuts)], ["doc_id", "start", "n_tokens", name])

    # Blocks are joined while they are still compressed, and decoded once.
    placed = blocks.select("part", "block", "doc_ids", "lengths", "ids").join(starts, ["part", "block"])
    return placed.select("doc_ids", "lengths", "ids", "before").mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")
