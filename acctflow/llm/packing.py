"""Token sequences of a fixed length, filled as fully as possible with whole documents."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctflow.llm.common import stored

CAPACITY = 4096
#: Pieces that one task packs at a time, on average.
GROUP_PIECES = 20_000
#: Times that pieces may be exchanged between groups.
MAX_ROUNDS = 5
#: Words whose ids a Python worker remembers from task to task.
REMEMBERED_WORDS = 1_000_000

PIECES = "_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Little-endian 32-bit token ids of each word, made on first use.

    The tokenizer splits at white space and drops it, so a text's ids are those of its words.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return ids


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The ids that this process already knows; tasks that follow one another share them."""
    return WordIds(Tokenizer.from_str(tokenizer_json))


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, ``end_id`` added, into pieces of ``capacity``; the last may be shorter.

    Returns _id, piece, start, length and the ids' checksum.  ``tokenizer_json`` is the content
    of a tokenizer's file; the tokenizer must split at white space and drop it.  A null text is
    empty: a piece with ``end_id`` alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = word_ids(tokenizer_json), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join(map(ids_of.__getitem__, words)) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc, n, at // 4, len(piece) // 4, zlib.crc32(piece)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=["_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).mapInArrow(run, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's bin and offset in it, and each bin's free space."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_bins: dict[int, list[int]] = {}
    spaces: list[int] = []  # sorted, those of open_bins
    free: list[int] = []
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        k = bisect_left(spaces, length)
        if k < len(spaces):
            space = spaces[k]
            chosen = open_bins[space].pop()
            if not open_bins[space]:
                del open_bins[space]
                spaces.pop(k)
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[at], offsets[at] = chosen, capacity - space
        free[chosen] = left = space - length
        if left:
            if left not in open_bins:
                open_bins[left] = []
                insort(spaces, left)
            open_bins[left].append(chosen)
    return bins, offsets, np.array(free, dtype=np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each k up to half the capacity, lengths over capacity - k count as a whole bin, those
    under k as nothing, the rest as they are.  No bin then holds more than one bin's worth.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    many, much = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    whole = many[-1] - many[capacity - k]
    return int((whole + -(-(much[capacity - k] - much[k - 1]) // capacity)).max())


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (the columns of PIECES).

    Pieces are dealt to groups by hash, and each group is packed by best-fit decreasing.  A
    lower bound certifies its number of sequences.  A certified group keeps its sequences,
    but for the least filled one; any other group keeps only full ones.  All other pieces are
    exchanged and packed again in fewer groups, until a single group has packed them.
    Offsets are gapless from 0.  Repeated rows are packed as often as they come.  Ids may be null.
    """
    # Rows are dealt by numbers of their own, as many may share an id or have none.
    done, rest = [], stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pack-pieces")
    columns = rest.columns
    for turn in range(MAX_ROUNDS):
        groups = max(1, -(-rest.count() // group_pieces))
        last = groups == 1 or turn == MAX_ROUNDS - 1

        def run(rows: pa.Table) -> pa.Table:
            lengths = rows["length"].to_numpy()
            bins, offsets, free = best_fit(lengths, capacity)
            again = free > 0
            if len(free) == fewest_bins(lengths, capacity):
                again = np.arange(len(free)) == (free.argmax() if free.any() else -1)
            first = (turn << 56) + (rows["_group"][0].as_py() << 24)
            places = {"sequence_id": first + bins, "offset": offsets, "_again": again[bins] & (not last)}
            return pa.table(dict(zip(columns, rows.select(columns).columns)) | {name: pa.array(place) for name, place in places.items()})

        group = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups))
        packed = rest.withColumn("_group", group).groupBy("_group").applyInArrow(run, f"{PIECES}, _row long, sequence_id long, offset long, _again boolean")
        packed = stored(packed, "pack-round")
        done.append(packed.where("not _again").drop("_again", "_row"))
        if last:
            break
        rest = packed.where("_again").select(columns)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack them: id, piece, start, length, ids_crc32, sequence_id, offset."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return pack(token_pieces(docs, id_col, text_col, tokenizer_json, end_id, capacity), capacity).withColumnRenamed("_id", id_col)
