"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is cut into small paragraphs and each one's digest is added to three cells of a table.
Subtracting the tables of two versions cancels what they share; the rest is peeled off cell by
cell, which recovers the digests of the differing paragraphs.  If too many differ for the
table, the comparison is repeated with a larger one.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import map_slices

# Cells of a stored fingerprint, and the growth of each further try.
CELLS = 24
GROWTH = 4
# Odd factors that spread a digest over the three parts of a table and check its sum.
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_CHECK = np.uint64(0xD6E8FEB86659FD93)
_REPEAT = np.uint64(0xA0761D6478BD642F)


def paragraph_digests(text: bytes) -> np.ndarray:
    """A distinct digest for each paragraph of the text, repeats included.

    Lines are cut further, after about every fourth word.  The letters before a blank decide
    whether it ends a paragraph, so an edit changes only the paragraphs that it touches.
    """
    b = np.frombuffer(text, np.uint8)
    blanks = np.flatnonzero(b <= 32)
    before = b[np.maximum(blanks - 1, 0)].astype(np.uint32) * 31 + b[np.maximum(blanks - 2, 0)] * np.uint32(17) + b[np.maximum(blanks - 3, 0)]
    ends = (blanks[(b[blanks] == 10) | (before * np.uint32(2654435761) >> np.uint32(30) == 0)] + 1).tolist()
    if not ends or ends[-1] != len(text):
        ends.append(len(text))
    digest = xxhash.xxh64_intdigest
    found = np.array([digest(text[a:e]) for a, e in zip([0, *ends], ends, strict=False) if e > a], np.uint64)
    found.sort()
    new = np.concatenate([[True], found[1:] != found[:-1]]) if len(found) else np.zeros(0, bool)
    at = np.arange(len(found))
    return found + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) * _REPEAT


def _places(digests: np.ndarray, cells: int) -> np.ndarray:
    """One cell in each third of the table: an array of 3 rows."""
    third = np.uint64(cells // 3)
    return ((digests * _SPREAD[:, None]) >> np.uint64(32)) % third + np.arange(3, dtype=np.uint64)[:, None] * third


def _checks(digests: np.ndarray) -> np.ndarray:
    mixed = (digests ^ (digests >> np.uint64(31))) * _CHECK
    return mixed ^ (mixed >> np.uint64(29))


def _add(tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
    """Add signed digests to rows of tables (counts, sums and check sums; arithmetic wraps)."""
    cells = tables.shape[2]
    flat = tables.reshape(3, -1)
    values = (signs, digests * signs, _checks(digests) * signs)
    for place in _places(digests, cells).astype(np.int64) + rows * cells:
        for table, value in zip(flat, values, strict=True):
            np.add.at(table, place, value)


def build(digests: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """The tables of several texts, in one array of (3, texts, cells)."""
    tables = np.zeros((3, len(digests), cells), np.uint64)
    keys = np.concatenate([np.zeros(0, np.uint64), *digests])
    _add(tables, np.repeat(np.arange(len(digests)), [len(d) for d in digests]), keys, np.ones(len(keys), np.uint64))
    return tables


def peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what differs: rows, digests and signs (1 or -1, wrapped), and which rows are complete."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    minus = np.uint64(2**64 - 1)
    for _ in range(tables.shape[2] + 1):
        counts, sums, checks = tables
        row, cell = np.nonzero((counts == 1) | (counts == minus))
        sign = counts[row, cell]
        digest = sums[row, cell] * sign
        pure = _checks(digest) * sign == checks[row, cell]
        if not pure.any():
            break
        order = np.lexsort((digest[pure], row[pure]))
        row, digest, sign = row[pure][order], digest[pure][order], sign[pure][order]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])])
        found.append((row[new], digest[new], sign[new]))
        _add(tables, row[new], digest[new], np.uint64(0) - sign[new])
    return *(np.concatenate(c) for c in zip(*found, strict=True)), ~tables.any((0, 2))


def differences(old: list[np.ndarray], new: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of versions, the digests only in the old and only in the new one."""
    out: list = [None] * len(old)
    left, cells = np.arange(len(old)), CELLS
    while len(left):
        tables = build([old[i] for i in left], cells) - build([new[i] for i in left], cells)
        rows, digests, signs, complete = peel(tables)
        order = np.argsort(rows, kind="stable")
        rows, digests, signs = rows[order], digests[order], signs[order]
        for at in np.flatnonzero(complete):
            own = slice(*np.searchsorted(rows, [at, at + 1]))
            out[left[at]] = digests[own][signs[own] == 1], digests[own][signs[own] != 1]
        left, cells = left[~complete], cells * GROWTH
    return out


def likeness(old: np.ndarray, new: np.ndarray, differing: int) -> float:
    """Share of the paragraphs of both versions that the other one has too; 1 for two empty texts."""
    total = len(old) + len(new)
    return 1 - differing / total if total else 1.0


def fingerprints(texts: list[bytes], digests: list[np.ndarray]) -> list[str]:
    """Digest of the whole text, then its table, as text."""
    tables = build(digests)
    packed = zip(texts, tables[0].astype(np.int32), tables[1], tables[2].astype(np.uint32), strict=True)
    return [f"{xxhash.xxh64_hexdigest(t)}:{base64.b64encode(c.tobytes() + s.tobytes() + k.tobytes()).decode()}" for t, c, s, k in packed]


def compare_versions(versions: DataFrame, columns: tuple[str, ...], pairs: tuple[tuple[str, str], ...],
                     digests: bool = False) -> DataFrame:
    """Compare versions of texts that stand side by side.

    For each column named in ``columns`` the result has its fingerprint, ``<column>_fingerprint``;
    for each pair ``(old, new)`` the likeness from 0 to 1, ``<old>_<new>_likeness``, and, if
    ``digests`` is set, the recovered paragraph digests ``<old>_<new>_removed`` and ``_added``.
    All other columns stay.  Null counts as an empty text; equal texts have equal fingerprints
    and likeness 1.
    """
    texts = sorted({*columns, *(c for pair in pairs for c in pair)})
    out = versions.select(F.struct(*(c for c in versions.columns if c not in texts)).alias("row"), *texts)
    names = [f"{c}_fingerprint string" for c in columns]
    for old, new in pairs:
        names += [f"{old}_{new}_likeness double"] + [f"{old}_{new}_{kind} array<long>" for kind in ("removed", "added") if digests]
    schema = f"row {out.schema['row'].dataType.simpleString()}, {', '.join(names)}"

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            content = {c: [(t or "").encode() for t in batch[c].to_pylist()] for c in texts}
            parts = {c: [paragraph_digests(t) for t in content[c]] for c in texts}
            results = [pa.array(fingerprints(content[c], parts[c])) for c in columns]
            for old, new in pairs:
                found = differences(parts[old], parts[new])
                results.append(pa.array([likeness(a, b, len(x) + len(y)) for a, b, (x, y) in zip(parts[old], parts[new], found, strict=True)], pa.float64()))
                if digests:
                    results += [pa.array([f[side].view(np.int64) for f in found], pa.list_(pa.int64())) for side in (0, 1)]
            return pa.RecordBatch.from_arrays([batch["row"], *results], ["row", *(n.split()[0] for n in names)])

        return apply

    return map_slices(out, make, schema, rows=128).select("row.*", *(n.split()[0] for n in names))
