"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import stored
from acctflow.llm.components import connected_components

SEED = 42
BITS = 64
#: The fingerprint is cut into segments of so many bits, whose set bits are counted.
SEGMENT_BITS = 4
SEGMENTS = BITS // SEGMENT_BITS

#: With more candidates than this, a fingerprint finds its links through shared neighbours.
MANY = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes.  No words: zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII only, as wanted
    if not words:
        return 0
    width = min(shingle, len(words))
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Return _id and _print, the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], names=["_id", "_print"])

    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    return rows.mapInArrow(run, "_id long, _print long")


def offsets(radius: int) -> list[int]:
    """Steps from one grid cell to those within a Manhattan distance, one of each opposite pair.

    A cell's key holds each segment's count in four bits, so a step is a number to add.
    """
    found = {(): 0}
    for axis in range(SEGMENTS):
        found = {
            (*steps, step): used + abs(step)
            for steps, used in found.items() for step in range(-radius, radius + 1) if used + abs(step) <= radius
        }
    ahead = [steps for steps in found if any(steps) and next(s for s in steps if s) > 0]
    return [sum(step << (4 * axis) for axis, step in enumerate(steps)) for steps in ahead]


def with_cells(prints: np.ndarray) -> np.ndarray:
    """Each fingerprint's grid cell: the number of set bits in each of its segments."""
    ones = prints.view(np.uint64)
    ones = ones - ((ones >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return ((ones & np.uint64(0x3333333333333333)) + ((ones >> np.uint64(2)) & np.uint64(0x3333333333333333)))


def near_links(prints: DataFrame, max_bits: int, many: int = MANY) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (_print) within ``max_bits`` of another.

    Bits that differ change the segments' counts by no more than their number, so linked
    fingerprints lie in cells within that Manhattan distance.  Each fingerprint looks into the
    occupied cells around it, and the exact distance decides.

    In a crowd of near copies, pairs would grow with its square.  There, fingerprints are
    linked through the values halfway between them instead: two are within ``max_bits`` just
    if some value is within half of that (rounded up and down) of each.  One link from each
    value's fingerprints to their smallest joins the same groups.
    """
    steps = np.array(offsets(max_bits), dtype=np.int64)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(with_cells(column).view(np.int64))], names=["_print", "_cell"])

    placed = stored(prints.select("_print").mapInArrow(cells, "_print long, _cell long"), "simhash-cells")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, cell = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at in range(0, len(own), 256):
                base = cell[at:at + 256]
                around = (base[:, None] + steps).ravel()
                # A count outside 0 to 4 has no cell; a borrow or carry shows as such a count.
                counts = around.view(np.uint64)
                fits = np.ones(len(around), dtype=bool)
                for axis in range(SEGMENTS):
                    fits &= ((counts >> np.uint64(4 * axis)) & np.uint64(15)) <= SEGMENT_BITS
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own[at:at + 256], len(steps))[fits]), pa.array(around[fits])], names=["_print", "_cell"])

    taken = placed.groupBy("_cell").agg(F.count("*").alias("_n"))
    asked = placed.mapInArrow(look, "_print long, _cell long")
    hits = asked.join(taken.hint("shuffle_hash"), "_cell").unionByName(placed.join(taken.where("_n > 1"), "_cell"))
    hits = stored(hits.select("_print", "_cell", "_n"), "simhash-hits")
    crowded = hits.groupBy("_print").agg(F.sum("_n").alias("_all")).where(F.col("_all") > many).select("_print")
    crowded = stored(crowded, "simhash-crowded")

    other = placed.select("_cell", F.col("_print").alias("_other"))
    sparse = hits.join(crowded, "_print", "left_anti").join(other, "_cell").where("_print <> _other")
    pairs = sparse.where(F.bit_count(F.col("_print").bitwiseXOR(F.col("_other"))) <= max_bits).select(F.col("_print").alias("a"), F.col("_other").alias("b"))

    around = hits.join(crowded, "_print").select("_cell").distinct()
    crowd = placed.join(around, "_cell", "left_semi").select("_print").unionByName(crowded).distinct()
    return pairs.unionByName(shared_neighbours(crowd, max_bits))


def shared_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join the distinct fingerprints within ``max_bits`` of another, by shared values."""
    flips = {0: 0}
    for used in range(1, (max_bits + 1) // 2 + 1):
        flips = {value ^ (1 << bit): used for value in flips for bit in range(BITS)} | flips
    reach = np.array(list(flips), dtype=np.uint64).view(np.int64)
    near = np.array(list(flips.values())) <= max_bits // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0).to_numpy():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(reach), own)), pa.array(own ^ reach), pa.array(near)], names=["_print", "_value", "_near"])

    values = prints.mapInArrow(spread, "_print long, _value long, _near boolean")
    # No more fingerprints can share a value than there are flips.
    stars = values.groupBy("_value").agg(F.min(F.when(F.col("_near"), F.col("_print"))).alias("a"), F.collect_set("_print").alias("_all"))
    return stars.where("a is not null and size(_all) > 1").select("a", F.explode("_all").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """Return id, fingerprint (16 hex digits) and component_id of every document.

    The component is named by the smallest id that can be reached by links of at most
    ``max_bits`` differing bits.  Texts of fewer words than a shingle are one shingle; null
    texts and those without words have fingerprint zero and link like any other.  Ids are
    integers; rows that share an id are judged one by one.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    prints = stored(rows.groupBy("_print").agg(F.min("_id").alias("_first")), "simhash-distinct")
    groups = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "_print")
    named = prints.join(groups, "_print")
    names = named.groupBy("component").agg(F.min("_first").alias("_least"))
    linked = named.join(names, "component").select("_print", "_least")
    components = prints.join(linked, "_print", "left").select("_print", F.coalesce("_least", "_first").alias("component_id"))
    return rows.join(components, "_print").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"
    )
