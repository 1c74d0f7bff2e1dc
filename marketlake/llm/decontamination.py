"""Benchmark decontamination: find and remove passages of test items in training text.

The items' words go into a generalised suffix automaton.  A document's words stream through
it once; at each word the automaton gives the longest suffix that occurs in any item, so
every shared passage is found whatever its place in the item.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER_ASCII, map_slices, read_table, replace_column, text_bytes, utf8
from marketlake.session import fresh_work_dir

# Words are runs of ASCII letters and digits and of all non-ASCII bytes; other bytes separate them.
_SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_ASCII)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# One automaton holds at most about this much item text; a Python worker then has some 400 MB.
# More items mean more passes over the documents, one automaton at a time.
BLOCK_CHARS = 2_000_000
# What one pass finds in a text: runs of hit words (end exclusive), and the items they come from.
PASSAGES = "struct<runs:array<struct<start:int,end:int>>,items:array<string>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_SEPARATED).split()


class ItemMatcher:
    """Suffix automaton of item words that reports which items' windows end at a word.

    ``near[s]`` is the closest state on the suffix path of ``s`` at which windows end;
    ``ends[s]`` maps their lengths to the items that hold them.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: dict[int, dict[int, set[str]]] = {}
        texts = [(name, words_of(text)) for name, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in texts:
            size = min(window, len(words))
            state = matched = 0
            for word in words:
                state, matched = self.next[state][word], matched + 1
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    matched = size
                    self.ends.setdefault(state, {}).setdefault(size, set()).add(name)
        self.near = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.ends else self.near[self.link[state]]

    def _state(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, state: int, word: bytes) -> int:
        """The state for the shorter strings of ``state`` that continue ``parent`` by ``word``."""
        if self.length[parent] + 1 == self.length[state]:
            return state
        short = self._state(self.length[parent] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = short
        while parent != -1 and self.next[parent].get(word) == state:
            self.next[parent][word] = short
            parent = self.link[parent]
        return short

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._state(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, self.next[last][word], word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of hit words (start, end) in order, and the items whose windows occur."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        edges, link, length, near = self.next, self.link, self.length, self.near
        state = matched = 0
        for at, word in enumerate(words):
            to = edges[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = edges[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            end = near[state]
            if end < 0:
                continue
            longest = 0
            while end > 0:
                for size, names in self.ends[end].items():
                    if size <= matched:
                        items |= names
                        longest = max(longest, size)
                end = near[link[end]]
            if longest:
                start = at + 1 - longest
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, at + 1))
        return runs, items


# The runs and items of each of a batch's texts, given as words.
Finder = Callable[[pa.RecordBatch, list[list[bytes]]], Iterable[tuple[list[tuple[int, int]], Iterable[str]]]]


def _with_finder(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, Finder]:
    """The documents, and a function that tells the benchmark passages in a batch of them.

    A benchmark of one block is matched by that function.  Of a larger one the passages are found
    first, block by block, and written; the documents then come with a column ``_passages``.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), utf8()).where("length(text) > 0")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))

    def matcher(block: int) -> Broadcast:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        return spark.sparkContext.broadcast(ItemMatcher([(r.item_id or "", bytes(r.text)) for r in rows], window))

    if blocks == 1:
        only = matcher(0)
        return docs, lambda batch, texts: map(only.value.find, texts)
    path = fresh_work_dir(spark, "benchmark-passages")
    for block in range(blocks):
        one = matcher(block)

        def make(one=one):
            def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
                found = {}
                for text in text_bytes(batch["text"]):
                    runs, names = one.value.find(words_of(text))
                    if runs:
                        found[hashlib.md5(text).hexdigest()] = {"runs": [{"start": a, "end": b} for a, b in runs], "items": sorted(names)}
                kind = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
                return pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), pa.array([*found.values()], kind)], ["digest", "passages"])

            return apply

        map_slices(docs.select(utf8()), make, f"digest string, passages {PASSAGES}").dropDuplicates(["digest"]).write.mode("append").parquet(path)
        one.destroy()
    found = spark.read.parquet(path).groupBy("digest").agg(F.collect_list("passages").alias("_passages"))
    joined = docs.withColumn("_digest", F.md5(F.coalesce("text", F.lit("")))).join(found, F.col("_digest") == F.col("digest"), "left")

    def stored(batch: pa.RecordBatch, texts: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int]], set[str]]]:
        for parts in batch["_passages"].to_pylist():
            runs = [(r["start"], r["end"]) for part in parts or [] for r in part["runs"]]
            yield merge_runs(runs), {name for part in parts or [] for name in part["items"]}

    return joined.drop("_digest", "digest"), stored


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Count each document's words that lie inside a passage of a benchmark item.

    A passage is ``window`` consecutive item words, or the whole item if it is shorter.
    Returns doc_id, n_words, runs (hit words as start and end, end exclusive) and items
    (sorted ids of the items whose passages occur).  Null and empty texts have no words;
    an item without text matches nothing, one without an id counts under an empty id;
    repeated documents each get a row.  Other columns are left out.
    """
    docs, find = _with_finder(docs.select("doc_id", "text"), benchmark, window)

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [words_of(text) for text in text_bytes(batch["text"])]
            found = [([{"start": a, "end": b} for a, b in merge_runs(runs)], sorted(names)) for runs, names in find(batch, texts)]
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) for t in texts]),
                 pa.array([r for r, _ in found], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([n for _, n in found], pa.list_(pa.string()))], ["doc_id", "n_words", "runs", "items"])

        return apply

    return map_slices(docs, make, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, runs array<struct<start:int,end:int>>, items array<string>")


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching runs."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def cut_words(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """The text without the given runs of words; punctuation between them goes too."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                          max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the documents' texts.

    A document of which more than ``max_coverage`` of the words lie in such passages is
    dropped; all others stay, with the same columns.  Passages of all items are found in the
    whole text before any is cut.  Texts without a passage, null ones included, are unchanged.
    """
    found, find = _with_finder(docs, benchmark, window)
    names = docs.columns

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, keep, changed = batch["text"].to_pylist(), [], False
            own = text_bytes(batch["text"])
            words = [words_of(text) for text in own]
            for at, (runs, _) in enumerate(find(batch, words)):
                runs = merge_runs(runs)
                keep.append(sum(b - a for a, b in runs) <= max_coverage * len(words[at]))
                if runs:
                    texts[at], changed = cut_words(own[at], runs).decode(), True
            return (replace_column(batch, "text", texts) if changed else batch).select(names).filter(pa.array(keep))

        return apply

    return map_slices(found, make, docs.schema)


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    found = benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
