"""Remove text that already stands in another document, found by a depth-limited radix sort.

Only strings of a fixed length matter, so suffixes are ordered by their first bytes alone:
groups that stay equal through that depth are exactly the repeated strings.

To keep the sort small, neighbouring strings are first dealt out together by a key that equal
strings share: the least hash of the shorter strings in them.  Whole runs of strings that
recur as they are, inside copied passages, are settled by comparing hashes of the runs.  Bytes
are only sorted where a key recurs in different surroundings, mostly at the ends of passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table
from marketlake.llm.packing import block_answers, by_first, by_shard, joined, questions_of, shard_count, split, store_blocks

LENGTH = 50
# Strings are dealt out by the least hash of the KEY bytes long strings in them.
KEY = 20
# Text handled together.
BLOCK_BYTES = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.int64(2**63 - 1)
_OWN, _REPEATED, _UNSURE = 0, 1, 2


def _words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one number."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))


def _hash(words: np.ndarray, at: np.ndarray | slice, offsets: tuple[int, ...]) -> np.ndarray:
    found = np.uint64(0)
    for offset in offsets:
        place = slice(offset, len(words) - LENGTH + offset) if isinstance(at, slice) else at + offset
        found = (found ^ words[place].astype(np.uint64)) * _MIX
        found ^= found >> np.uint64(29)
    return found


@dataclass
class Runs:
    """Runs of neighbouring strings with the same key in a block of texts.

    ``start`` and ``count`` give the strings of each run; ``kind`` numbers the runs that are
    equal in key and content, in the order of ``keys`` and ``digests``.  ``first`` is the
    smallest document order of each kind and ``sample`` one of its runs there.
    """

    data: np.ndarray
    ends: np.ndarray
    start: np.ndarray
    count: np.ndarray
    order: np.ndarray
    kind: np.ndarray
    keys: np.ndarray
    digests: np.ndarray
    first: np.ndarray
    sample: np.ndarray


def find_runs(texts: list[bytes], orders: np.ndarray) -> Runs:
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join([*texts, bytes(2 * LENGTH)]), np.uint8)
    words = _words_at(data)
    hashes = _hash(words, slice(None), (0, 8, KEY - 8))
    least, width = hashes, 1
    while 2 * width <= LENGTH - KEY + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - KEY + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    steps = np.zeros(len(data) + 1, np.int32)
    whole = sizes >= LENGTH
    np.add.at(steps, (ends - sizes)[whole], 1)
    np.add.at(steps, ends[whole] - LENGTH + 1, -1)
    inside = np.cumsum(steps)[:len(least)] > 0
    edge = np.ones(len(least) + 1, bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(edge)
    keep = inside[bounds[:-1]]
    start, count = bounds[:-1][keep], np.diff(bounds)[keep]
    pieces = -(-count // LENGTH)  # the hashes of its first and last string cover a run of this length
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, left = np.repeat(start, pieces) + piece * LENGTH, np.repeat(count, pieces) - piece * LENGTH
    count = np.minimum(left, LENGTH)
    spread = (*range(0, LENGTH - 8, 8), LENGTH - 8)
    digests = (_hash(words, start, spread) * _MIX ^ _hash(words, start + count - 1, spread)) * _MIX + count.astype(np.uint64)
    keys, order = least[start], orders[np.searchsorted(ends, start, side="right")]
    by = np.lexsort((order, digests, keys))
    new = np.ones(len(by), bool)
    new[1:] = (keys[by[1:]] != keys[by[:-1]]) | (digests[by[1:]] != digests[by[:-1]])
    kind = np.empty(len(by), np.int64)
    kind[by] = np.cumsum(new) - 1
    sample = by[new]
    return Runs(data, ends, start, count, order, kind, keys[sample], digests[sample], order[sample], sample)


def repeated_strings(data: np.ndarray, starts: np.ndarray, orders: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which of the strings also start at a place of smaller order.

    Most significant digits first, 8 bytes each: every pass splits the groups that are still
    equal, and strings left alone drop out.
    """
    words = _words_at(data)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for offset in (*range(0, length - 8, 8), length - 8):
        digit = words[starts[rows] + offset].astype(np.uint64)
        by = np.lexsort((digit, group))
        rows, group, digit = rows[by], group[by], digit[by]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        sizes = np.diff(np.flatnonzero(new))
        group = np.repeat(np.arange(len(sizes)), sizes)
        shared = np.repeat(sizes > 1, sizes)
        rows, group = rows[shared], group[shared]
    repeated = np.zeros(len(starts), bool)
    if len(rows):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        least = np.minimum.reduceat(orders[rows], first)
        repeated[rows] = orders[rows] > np.repeat(least, np.diff([*first, len(rows)]))
    return repeated


def _orders(ids: list) -> np.ndarray:
    """Documents in order of their ids; those without an id come last, together."""
    return np.array([_LAST if i is None else i for i in ids], np.int64)


def _each_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Runs]]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            yield row, find_runs(row["texts"], _orders(row["ids"]))


def _in_place(answers: list[dict] | None, shard: np.ndarray) -> np.ndarray:
    """Answers, which come shard by shard, in the order in which the questions stand."""
    out = np.zeros(len(shard), np.uint8)
    out[np.argsort(shard, kind="stable")] = joined([a["answer"] for a in answers or []], np.uint8)
    return out


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Cut every string of 50 bytes that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining
    bytes).  Overlapping strings all count, and all are judged on the input.  Null counts as
    empty; texts under 50 bytes stay whole.  Rows that share an id don't affect each other;
    rows without an id come after all others.  Each input row gives one row; other columns are
    left out.
    """
    blocks = store_blocks(docs, BLOCK_BYTES)
    shards = np.uint64(shard_count(docs.sparkSession, 1))

    def ask_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, runs in _each_block(batches):
            key = runs.keys.view(np.uint8).reshape(-1, 8)[:, 2:7]
            parts = split(runs.keys % shards, np.ascontiguousarray(key), runs.digests, runs.first)
            yield questions_of(row["block"], parts, ["keys", "digests", "orders"])

    def judge_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block, keys, digests, orders in by_first(batches):
            sizes = [len(d) // 8 for d in digests]
            raw = np.zeros((sum(sizes), 8), np.uint8)
            raw[:, :5] = joined(keys, np.uint8).reshape(-1, 5)
            yield _replies(shard, block, sizes, _judge(raw.view(np.uint64).ravel(), joined(digests, np.uint64), joined(orders, np.int64)))

    questions = blocks.mapInArrow(ask_kinds, "shard int, block long, keys binary, digests binary, orders binary")
    kinds = block_answers(by_shard(questions).mapInArrow(judge_kinds, "shard int, block long, answer binary"), "kinds")
    judged = blocks.join(kinds, "block", "left")

    def ask_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, runs in _each_block(batches):
            unsure = np.flatnonzero(_in_place(row["kinds"], runs.keys % shards) == _UNSURE)
            start, count = runs.start[runs.sample[unsure]], runs.count[runs.sample[unsure]]
            parts = []
            for shard, (places,) in split(runs.keys[unsure] % shards, np.arange(len(unsure))):
                at = np.frombuffer(places, np.int64)
                text = b"".join(runs.data[a:a + n + LENGTH - 1].tobytes() for a, n in zip(start[at].tolist(), count[at].tolist(), strict=True))
                parts.append((shard, [text, count[at].astype(np.uint8).tobytes(), runs.first[unsure][at].tobytes()]))
            yield questions_of(row["block"], parts, ["texts", "counts", "orders"])

    def judge_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block, texts, counts, orders in by_first(batches):
            count = joined(counts, np.uint8).astype(np.int64)
            data = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
            size = count + LENGTH - 1
            starts = np.repeat(np.cumsum(size) - size - np.cumsum(count) + count, count) + np.arange(count.sum())
            found = repeated_strings(data, starts, np.repeat(joined(orders, np.int64), count))
            yield _replies(shard, block, [int(np.frombuffer(c, np.uint8).sum(dtype=np.int64)) for c in counts], found.astype(np.uint8))

    questions = judged.mapInArrow(ask_strings, "shard int, block long, texts binary, counts binary, orders binary")
    strings = block_answers(by_shard(questions).mapInArrow(judge_strings, "shard int, block long, answer binary"), "strings")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, runs in _each_block(batches):
            yield _cut(row, runs, shards)

    return judged.join(strings, "block", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _replies(shard: int, blocks: list[int], sizes: list[int], answers: np.ndarray) -> pa.RecordBatch:
    ends = np.cumsum(sizes).tolist()
    return pa.RecordBatch.from_arrays([pa.array([shard] * len(blocks), pa.int32()), pa.array(blocks, pa.int64()),
                                       pa.array([answers[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)])], ["shard", "block", "answer"])


def _judge(keys: np.ndarray, digests: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Runs that recur as a whole after their first document, and those whose key has other runs too."""
    by = np.lexsort((orders, digests, keys))
    key, order = keys[by], orders[by]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_kind = new_key | np.concatenate([[True], digests[by[1:]] != digests[by[:-1]]])
    kinds = np.flatnonzero(new_kind)
    first = np.repeat(order[kinds], np.diff([*kinds, len(by)]))
    groups = np.flatnonzero(new_key)
    mixed = np.repeat(np.add.reduceat(new_kind.astype(np.int64), groups) > 1, np.diff([*groups, len(by)]))
    answers = np.empty(len(by), np.uint8)
    answers[by] = np.where(order > first, _REPEATED, np.where(mixed, _UNSURE, _OWN))
    return answers


def _cut(row: dict, runs: Runs, shards: np.uint64) -> pa.RecordBatch:
    answer = _in_place(row["kinds"], runs.keys % shards)
    steps = np.zeros(len(runs.data) + 1, np.int32)
    gone = (answer[runs.kind] == _REPEATED) | (runs.order > runs.first[runs.kind])
    np.add.at(steps, runs.start[gone], 1)
    np.add.at(steps, (runs.start + runs.count)[gone] + LENGTH - 1, -1)
    unsure = np.flatnonzero(answer == _UNSURE)
    count = runs.count[runs.sample[unsure]]
    own = np.zeros(len(runs.keys), np.int64)  # where each kind's answers for its strings begin
    own[unsure] = np.cumsum(count) - count
    repeated = _in_place(row["strings"], np.repeat(runs.keys[unsure] % shards, count))
    left = np.flatnonzero(~gone & (answer[runs.kind] == _UNSURE))
    n = runs.count[left]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = (np.repeat(runs.start[left], n) + within)[repeated[np.repeat(own[runs.kind[left]], n) + within] == 1]
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + LENGTH, -1)
    removed = np.cumsum(steps)[:-1] > 0
    out = []
    for doc_id, text, end in zip(row["ids"], row["texts"], runs.ends.tolist(), strict=True):
        mask = removed[end - len(text):end]
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[:1].sum())
        out.append((doc_id, len(text), int(np.count_nonzero(mask)), spans, runs.data[end - len(text):end][~mask].tobytes() if spans else text))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*[pa.int64()] * 4, pa.binary()], strict=True)], names)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much of it repeats earlier documents, and a digest of the rest."""
    found = remove_repeated_text(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
