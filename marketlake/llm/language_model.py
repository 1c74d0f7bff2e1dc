"""Log probabilities of texts under a bigram model learned from the corpus.

The model is an n-gram trie with two levels, words and the words that follow them, cut into
shards.  A level's keys rise, so they are kept in Elias-Fano form; counts of pairs are quantised
to one byte.  Every n-gram of the training texts is in the model, which therefore grows with the
corpus and is never gathered in one place: blocks of texts send their distinct n-grams to the
shards once, both to be counted and to be looked up, and get the counts back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import LOWER_ASCII, bounds_of, read_table
from marketlake.llm.packing import block_answers, by_first, by_shard, joined, questions_of, shard_count, split, store_blocks
from marketlake.llm.toxicity import held_out
from marketlake.session import materialize

# Text handled at once in a task.
BLOCK_BYTES = 4_000_000
# Weight of a word's own frequency against what was seen after the word before it, in occurrences.
PRIOR = 50.0
# The counts that one byte can stand for: small ones exactly, larger ones rounded down.
CODEBOOK = np.concatenate([np.arange(64), np.geomspace(64, 2.0**50, 192).round()])
END = np.uint64(xxhash.xxh64_intdigest(b""))
_SUMS = ("total", "distinct", "once", "twice")
_HALF, _SPREAD = np.uint64(32), np.uint64(0x9E3779B97F4A7C15)


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words and the end of the text."""
    digest = xxhash.xxh64_intdigest
    return np.array([*map(digest, text.translate(LOWER_ASCII).split()), END], np.uint64)


class MonotoneSequence:
    """A rising sequence in Elias-Fano form: low bytes in full, high parts as a bit per value and step."""

    def __init__(self, low: bytes, high: bytes, size: int):
        self.shift = np.uint64(8 * len(low) // max(1, size))
        whole = np.zeros((size, 8), np.uint8)
        whole[:, :int(self.shift) // 8] = np.frombuffer(low, np.uint8).reshape(size, -1) if size else 0
        self.low = whole.view(np.uint64).ravel()
        self.bits = np.unpackbits(np.frombuffer(high, np.uint8))

    @staticmethod
    def encode(values: np.ndarray) -> tuple[bytes, bytes]:
        top = int(values[-1]) if len(values) else 0
        shift = next(s for s in range(8, 64, 8) if s == 56 or top >> s <= 16 * len(values) + 64)
        high = (values >> np.uint64(shift)).astype(np.int64)
        bits = np.zeros((top >> shift) + len(values) + 2, bool)
        bits[high + np.arange(len(values))] = True
        return values.view(np.uint8).reshape(-1, 8)[:, :shift // 8].tobytes(), np.packbits(bits).tobytes()

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(self.bits)
        return (ones - np.arange(len(ones))).astype(np.uint64) << self.shift | self.low

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of the values in the sequence, -1 for those that are not in it."""
        steps = np.flatnonzero(self.bits == 0)
        starts = np.concatenate([[0], steps - np.arange(len(steps))])
        high = values >> self.shift
        inside = high < len(starts) - 1
        high = np.where(inside, high, 0).astype(np.int64)
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        at, last = starts[high], starts[high + 1]
        end = last.copy()
        while (open_ := np.flatnonzero(at < end)).size:  # successor search within the high part
            middle = (at[open_] + end[open_]) // 2
            less = self.low[middle] < low[open_]
            at[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        found = np.full(len(values), -1)
        hit = np.flatnonzero(inside & (at < last))
        hit = hit[self.low[at[hit]] == low[hit]]
        found[hit] = at[hit]
        return found


@dataclass
class Ngrams:
    """Distinct words and pairs of some texts: keys and shards, and the place of each token's own."""

    keys: np.ndarray
    shard: np.ndarray
    words: np.ndarray
    pairs: np.ndarray

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each occurs at the tokens that are marked."""
        return np.bincount(np.concatenate([self.words[learned], self.pairs[learned]]), minlength=len(self.keys))


def ngrams_of(tokens: np.ndarray, shards: int) -> Ngrams:
    """N-grams of whole texts.  Words are dealt to the first ``shards`` shards, pairs to as many more.

    A pair's key has half of the hash of the word before it, then half of its own, so that in a
    level the words that follow a word stand together.  The shard depends on all of both
    hashes, which spreads what follows a frequent word over all shards.
    """
    words, place = np.unique(tokens, return_inverse=True)
    before = np.concatenate([[END], tokens[:-1]])  # the end of a text comes before the first word of one
    pairs, first, pair_place = np.unique(before >> _HALF << _HALF | tokens >> _HALF, return_index=True, return_inverse=True)
    mixed = (before[first] * _SPREAD ^ tokens[first]) * _SPREAD >> _HALF
    shard = np.concatenate([words % np.uint64(shards), mixed % np.uint64(shards) + np.uint64(shards)]).astype(np.int64)
    return Ngrams(np.concatenate([words, pairs]), shard, place, pair_place + len(words))


@dataclass
class WordFrequencies:
    """The number of all training tokens, of distinct ones, and of those seen once and twice."""

    total: int
    distinct: int
    once: int
    twice: int

    def plain(self, counts: np.ndarray) -> np.ndarray:
        """Share of words by their counts, half an occurrence added to each."""
        return (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Share of words by their discounted counts; all unknown words together get what is discounted."""
        discount = self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5
        total = max(1, self.total)
        return np.where(counts > 0, (counts - discount) / total, discount * max(1, self.distinct) / total)


def build_level(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[MonotoneSequence, np.ndarray]:
    """One shard of a trie level from the n-grams of many blocks, and the count of each key."""
    every, seen = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    every, seen = every[seen > 0], seen[seen > 0]
    order = np.argsort(every, kind="stable")
    starts = bounds_of(every[order])[:-1]
    own = every[order[starts]]
    return MonotoneSequence(*MonotoneSequence.encode(own), len(own)), np.add.reduceat(seen[order], starts) if len(own) else seen


def score_texts(docs: DataFrame, learned: Column, prior: float = PRIOR) -> DataFrame:
    """Learn from the rows for which ``learned`` holds, and score all rows.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base and score.
    ``score`` is the log10 probability of the text: each word's count after the word before it,
    smoothed by ``prior`` times its own share.  ``base`` is the log10 probability by plain word
    shares.  Null and empty texts are the end token alone.  Each input row gives one row; other
    columns are left out.
    """
    blocks, shards = store_blocks(docs, BLOCK_BYTES, learned), shard_count(docs.sparkSession)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found, sizes in _each_block(batches, shards):
            parts = split(found.shard, found.keys, found.counts(np.repeat(np.array(row["marks"]), sizes)).astype(np.uint32))
            yield questions_of(row["block"], ((shard, [*MonotoneSequence.encode(np.frombuffer(keys, np.uint64)), counts])
                                              for shard, (keys, counts) in parts), ["low", "high", "counts"])

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block, low, high, counts in by_first(batches):
            counts = [np.frombuffer(c, np.uint32) for c in counts]
            keys = [MonotoneSequence(a, b, len(c)).values() for a, b, c in zip(low, high, counts, strict=True)]
            level, seen = build_level(keys, counts)
            is_word = shard < shards
            stored = np.append(seen if is_word else (np.searchsorted(CODEBOOK, seen, side="right") - 1).astype(np.uint8), seen.dtype.type(0))
            stored = stored.astype(np.int64 if is_word else np.uint8)
            places = np.split(level.find(np.concatenate(keys)), np.cumsum([*map(len, keys)])[:-1])
            sums = [int(seen.sum()), len(seen), int((seen == 1).sum()), int((seen == 2).sum())] if is_word else [0] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(block), pa.int32()), pa.array(block), pa.array([stored[p].tobytes() for p in places]),
                 *(pa.array([n] + [0] * (len(block) - 1)) for n in sums)], ["shard", "block", "answer", *_SUMS])

    questions = blocks.mapInArrow(ask, "shard int, block long, low binary, high binary, counts binary")
    answers = materialize(by_shard(questions).mapInArrow(
        answer, f"shard int, block long, answer binary, {', '.join(f'{n} long' for n in _SUMS)}"), "ngram-counts")
    frequencies = WordFrequencies(*(n or 0 for n in answers.agg(*map(F.sum, _SUMS)).first()))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, found, sizes in _each_block(batches, shards):
            counts = np.zeros(len(found.keys))
            counts[np.argsort(found.shard, kind="stable")] = np.concatenate(
                [joined([a["answer"] for a in row["answers"] if a["shard"] < shards], np.int64),
                 CODEBOOK[joined([a["answer"] for a in row["answers"] if a["shard"] >= shards], np.uint8)]])
            own, after = counts[found.words], counts[found.pairs]
            before, share = np.concatenate([own[-1:], own[:-1]]), frequencies.smoothed(own)
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in ((own > 0).astype(np.int64), np.log10(frequencies.plain(own)),
                                                         np.log10((after + prior * share) / (before + prior)))]
            yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), *map(pa.array, (sizes, *sums))],
                                             ["doc_id", "n_tokens", "n_known", "base", "score"])

    return (blocks.join(block_answers(answers, "answers"), "block")
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double")
            .withColumn("train_tokens", F.lit(frequencies.total).cast("long")))


def _each_block(batches: Iterable[pa.RecordBatch], shards: int) -> Iterator[tuple[dict, Ngrams, np.ndarray]]:
    """Each block with its n-grams and the number of tokens of each text."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            tokens = [*map(token_hashes, row.pop("texts"))]
            yield row, ngrams_of(np.concatenate(tokens), shards), np.array([*map(len, tokens)])


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document, and that of a plain word count model; a fifth is held out of training."""
    out = held_out(5, 1)
    return score_texts(read_table(spark, base_dir, "documents"), ~out).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("base").alias("base_score"), "score")
