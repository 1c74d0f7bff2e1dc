"""Stretches of text that repeat the same few words over and over, and texts without the repeats.

The words of many texts are put in one sequence, with a wall of its own kind after each text.
Recompression turns it into a run-length grammar: steps that name each block of equal symbols
alternate with steps that name pairs of neighbours, until one symbol stands for each text.  The
same words get the same names wherever they stand, so how far two places agree is read from the
grammar by climbing it as long as they do, and going down where they part.

A run with period q is at least 4 q long, so a grid of every third multiple of q hits its part
where words q apart are equal.  Only grid points where they are equal are extended.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import spans_by_size

# A run repeats its period at least so often, and has so many words at least.
MIN_REPEATS, MIN_WORDS = 4, 6
# Texts are taken together up to so many bytes; a longer text is taken alone.
SLICE_BYTES = 2_000_000
# Grid points compared at a time.
GRID_POINTS = 1 << 20


@dataclass
class Level:
    """Symbols of one step of the grammar, and how the next step groups them.

    ``above`` numbers the group of each symbol; ``first`` holds where each group starts, and the end.
    """

    symbols: np.ndarray
    blocks: bool
    above: np.ndarray
    first: np.ndarray

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        return Level(self.symbols[::-1], self.blocks, self.first.size - 2 - self.above[::-1], self.symbols.size - self.first[::-1])


def compress(symbols: np.ndarray, walls: np.ndarray) -> list[Level]:
    """The grammar of a sequence, lowest level first.

    ``walls`` marks symbols that occur once and are never paired; both ends must be walls.
    """
    levels, random = [], np.random.default_rng(1)
    blocks = True
    while True:
        if blocks:
            joins = np.append(False, symbols[1:] == symbols[:-1])
        else:
            left = random.random(int(symbols.max()) + 1) < 0.5
            is_left, is_right = left[symbols] & ~walls, ~left[symbols] & ~walls
            either = [np.append(False, a[:-1] & b[1:]) for a, b in ((is_left, is_right), (is_right, is_left))]
            joins = max(either, key=np.count_nonzero)
        if joins.any():
            heads = np.flatnonzero(~joins).astype(np.int32)
            first = np.append(heads, np.int32(len(symbols)))
            if blocks:
                tails = np.diff(first)
            else:
                tails = np.where(np.append(joins, False)[heads + 1], np.append(symbols, 0)[heads + 1] + 1, 0)
            names = pd.factorize(symbols[heads].astype(np.int64) << 32 | tails)[0].astype(np.int32)
            levels.append(Level(symbols, blocks, (np.cumsum(~joins) - 1).astype(np.int32), first))
            symbols, walls = names, walls[heads]
        # Between two walls one symbol is left at most.
        if not (~walls[1:] & ~walls[:-1]).any():
            return [*levels, Level(symbols, False, np.zeros(0, np.int32), np.zeros(1, np.int32))]
        blocks = not blocks


def common_lengths(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest level agree from each place of ``a`` and of ``b`` on; a < b."""
    at_a, at_b = a.copy(), b.copy()
    top = len(levels) - 1
    parted = np.full(len(a), top)
    climbing = np.arange(len(a))
    for number, level in enumerate(levels[:-1]):
        x, y = at_a[climbing], at_b[climbing]
        group_x, group_y = level.above[x], level.above[y]
        rest_x, rest_y = level.first[group_x + 1] - x, level.first[group_y + 1] - y
        inside = (level.first[group_x] != x) | (level.first[group_y] != y)
        same = level.symbols[x] == level.symbols[y]
        step = np.where(inside & same, np.minimum(rest_x, rest_y), 0)
        at_a[climbing], at_b[climbing] = x + step, y + step
        stops = inside & (~same | (rest_x != rest_y))
        parted[climbing[stops]] = number
        climbing = climbing[~stops]
        at_a[climbing], at_b[climbing] = level.above[np.stack([at_a[climbing], at_b[climbing]])]
    highest_first = np.argsort(-parted, kind="stable")
    for number in range(top - 1, -1, -1):
        level = levels[number]
        those = highest_first[:np.searchsorted(-parted[highest_first], -number)]
        group_x, group_y = at_a[those], at_b[those]
        x, y = level.first[group_x], level.first[group_y]
        step = np.minimum(level.first[group_x + 1] - x, level.first[group_y + 1] - y) if level.blocks else 1
        step = np.where(level.symbols[x] == level.symbols[y], step, 0)
        at_a[those], at_b[those] = x + step, y + step
    return at_a - a


def grid_points(symbols: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid places and periods with equal words one period apart.

    ``limits[q - 1]`` is where the texts that are long enough for period q end.
    """
    periods = np.arange(1, len(limits) + 1)
    counts = -(-limits // (3 * periods))
    ends = np.cumsum(counts)
    start = 0
    while start < len(periods):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + GRID_POINTS)))
        own = counts[start:stop]
        period = np.repeat(periods[start:stop], own)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(own) - own, own)) * 3 * period
        inside = place + period < len(symbols)
        place, period = place[inside], period[inside]
        equal = symbols[place] == symbols[place + period]
        yield place[equal].astype(np.int32), period[equal].astype(np.int32)
        start = stop


def runs_of(symbols: np.ndarray, walls: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, one row each, by start and then period."""
    levels, found = [], [np.zeros((0, 3), np.int64)]
    for place, period in grid_points(symbols, limits):
        if not len(place):
            continue
        levels = levels or compress(symbols, walls)
        mirrored = [level.mirrored() for level in levels[:-1]] + levels[-1:]
        # Read from the right, the later place comes first.
        before = common_lengths(mirrored, len(symbols) - place - period, len(symbols) - place)
        length = before + common_lengths(levels, place, place + period) + period
        runs = np.stack([place - before, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)]
        found.append(np.unique(runs, axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a run's period gives the same stretch again.
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each text without repeats, its words joined by single spaces, and its runs."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, text_of = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    words, text_of = words.filter(real), text_of[real.to_numpy(zero_copy_only=False)]
    counts = np.bincount(text_of, minlength=len(texts))
    # The longest texts come first, so that those long enough for a period are all at the start.
    order = np.argsort(-counts, kind="stable")
    ends = np.cumsum(counts[order] + 1)
    begin = np.empty(len(texts), np.int64)
    begin[order] = ends - counts[order]
    places = np.arange(len(words)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
    size = len(words) + len(texts) + 1
    symbols, walls = np.arange(len(words), len(words) + size, dtype=np.int32), np.ones(size, bool)
    symbols[places], walls[places] = words.dictionary_encode().indices.to_numpy(), False
    periods = np.arange(1, counts.max(initial=0) // MIN_REPEATS + 1)
    enough = np.searchsorted(-counts[order], -np.maximum(MIN_WORDS, MIN_REPEATS * periods), "right")
    runs = runs_of(symbols, walls, np.append(0, ends)[enough])

    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = (np.cumsum(change) == 0)[places]
    offsets = np.append(0, np.cumsum(np.bincount(text_of[kept], minlength=len(texts))))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept))), " ")

    text_of_run = order[np.searchsorted(ends, runs[:, 0], "right")] if len(runs) else np.zeros(0, int)
    by_text = np.argsort(text_of_run, kind="stable")
    runs, text_of_run = runs[by_text], text_of_run[by_text]
    parts = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begin[text_of_run]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                       ["start", "length", "period"])
    offsets = np.append(0, np.cumsum(np.bincount(text_of_run, minlength=len(texts))))
    return collapsed, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each input row as a struct column ``row``, its text without repeats, and its ``runs``.

    A run is a stretch of words, as long as possible, in which words one period apart are equal;
    ``start`` counts words from 0.  Of each run the first period stays.  Words are joined by single
    spaces.  Null and empty texts have no runs and give an empty text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.array().cast("array<struct<start:long,length:long,period:long>>").alias("runs"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in spans_by_size(batch["row"].field("text"), SLICE_BYTES):
                row = batch["row"].slice(start, end - start)
                fields, names = row.flatten(), [f.name for f in row.type]
                at = names.index("text")
                fields[at], runs = collapse(fields[at])
                yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, names), runs], ["row", "runs"])

    return rows.mapInArrow(run, rows.schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the rest of the text.

    Of runs of equal length the first one counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("row.text"), 256).alias("collapsed_sha256"))
