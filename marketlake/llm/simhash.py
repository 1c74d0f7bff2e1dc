"""Near-duplicate documents by SimHash fingerprints, compared as bit planes.

Fingerprints that differ in few bits agree in some of their blocks of bits, so only those
that share two blocks are compared.  The comparison is bit-sliced: the fingerprints of a group
are stored as 64 planes, one bit of each fingerprint per plane, and one word operation updates
the distances to 64 fingerprints at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER_ASCII, map_slices, read_table, text_bytes, utf8
from marketlake.llm.components import connected_components
from marketlake.session import materialize

SEED = 42
# First bit and width of each block.  With 3 differing bits, at least 2 of 5 blocks agree.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
MAX_DISTANCE = 3
# Groups of more fingerprints are compared in pairs of parts of about this size.
PART_ROWS = 2048
# Small groups are compared together, in runs of about so many fingerprints.
RUN_ROWS = 512

_LANES = np.uint64(0x0101010101010101)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The bits set in over half of the XXH64 hashes of the text's word shingles; 0 without words."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:], strict=False)], np.uint64)
    # Byte lanes count 8 bits at once; 255 hashes fit a lane.
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & _LANES
    counts = np.add.reduceat(lanes, np.arange(0, len(hashes), 255)).view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64)
    return int(np.packbits(counts.T.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def near_masks(prints: np.ndarray, radius: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint, a bit mask of those within the radius (at most 3), itself included.

    Two bit-planes count the distances up to 3, carries beyond mark what is too far.  Words in
    which every distance is too far are given up.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    flips = np.where(bits[:n].T, _ALL, np.uint64(0))
    row, word = np.divmod(np.arange(n * width), width)
    padding = np.packbits(np.arange(width * 64) >= n, bitorder="little").view(np.uint64)
    ones, twos, far = np.zeros(n * width, np.uint64), np.zeros(n * width, np.uint64), padding[word]
    for plane in range(64):
        differs = planes[plane][word] ^ flips[plane][row]
        carry = ones & differs
        ones ^= differs
        far |= twos & carry
        twos ^= carry
        if plane % 8 == 7:
            alive = far != _ALL
            row, word, ones, twos, far = row[alive], word[alive], ones[alive], twos[alive], far[alive]
    near = np.zeros((n, width), np.uint64)
    near[row, word] = ~(far | {3: np.uint64(0), 2: ones & twos, 1: twos, 0: ones | twos}[radius])
    return near


def roots_of(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric bit matrix, the first row it is linked to by any path."""
    n = len(near)
    root = np.arange(n)
    linked = np.bitwise_count(near).sum(1) > 1
    for first in np.flatnonzero(linked):
        if not linked[first]:
            continue
        new = np.array([first])
        while len(new):
            root[new] = first
            linked[new] = False
            reached = np.bitwise_or.reduce(near[new], axis=0)
            hits = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[:n])
            new = hits[linked[hits]]
    return root


def document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (64 bits as a long) of each row; null and empty texts have 0."""
    rows = docs.select("doc_id", utf8(), F.lit(0).cast("long").alias("fingerprint"))

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])], np.uint64)
            return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

        return apply

    return map_slices(rows, make, rows.drop("text").schema)


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within the radius, by the ids given with them.

    ``prints`` has distinct ``fingerprint`` values and an ``id`` for each.  Only links that
    keep a compared group connected are returned, never all pairs.
    """
    keys = []
    for table, chosen in enumerate(combinations(BLOCKS, 2)):
        key = F.lit(table).cast("long")
        for start, width in chosen:
            key = F.shiftleft(key, width).bitwiseOR(F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1)))
        keys.append(key)
    rows = prints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = (rows.groupBy("key").count().where(F.col("count") > PART_ROWS)
             .select("key", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.least(own, i) * parts + F.greatest(own, i))
    rows = rows.join(large, "key", "left").select("key", F.explode(pairs).alias("pair"), "id", "fingerprint")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _runs(batches):
            near = near_masks(values, radius)
            root = roots_of(near)
            at = np.flatnonzero(root != np.arange(len(root)))
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[root[at]])], ["a", "b"])

    return rows.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(compare, "a long, b long")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and fingerprints of runs of whole groups from sorted batches, without groups of one row."""
    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        held = np.hstack([held, [batch[c].to_numpy() for c in ("key", "pair", "id", "fingerprint")]])
        changes = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
        if len(changes):
            yield from _cut(held[:, :changes[-1]], np.array([0, *changes]))
            held = held[:, changes[-1]:]
    yield from _cut(held, np.array([0, held.shape[1]]))


def _cut(rows: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = np.diff(starts)
    rows, ends = np.ascontiguousarray(rows[2:, np.repeat(sizes > 1, sizes)]), np.cumsum(sizes[sizes > 1])
    at = 0
    while at < rows.shape[1]:
        end = ends[min(np.searchsorted(ends, at + RUN_ROWS), len(ends) - 1)]
        yield rows[0, at:end], rows[1, at:end].view(np.uint64)
        at = end


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and its group: (doc_id, fingerprint as a long, component_id).

    Documents whose fingerprints differ in at most ``radius`` bits (3 at most) are linked;
    ``component_id`` is the smallest doc_id that a document reaches over any links, itself
    included.  Null, empty and blank texts have fingerprint 0 and are linked like any others.
    A row without an id takes the group of its equal fingerprints.  Each input row gives one
    row; other columns are left out.
    """
    found = materialize(document_fingerprints(docs, shingle_words), "fingerprints")
    prints = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(prints.where("id is not null"), radius))
    groups = prints.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    # Both sides are plain scans, so that adaptive execution can split a fingerprint with many copies.
    groups = materialize(groups, "fingerprint-groups")
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Rows that share an id stay or go together; rows without an id stay.
    """
    repeats = near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents")).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
