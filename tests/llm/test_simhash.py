import random
import re

import numpy as np
import pytest
import xxhash

from marketlake.llm import simhash
from marketlake.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text))
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest node reachable from each, by plain union."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_equals_plain_count():
    rng = random.Random(1)
    texts = [b"", b" \t", b"One", b"One two", b"a b c", "é Ü x\x85y".encode()]
    texts += [b" ".join(rng.choices([b"aa", b"B", b"cc\x0b", b"d"], k=k)) for k in (3, 4, 5, 255, 256, 257, 258, 1200)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_equal_bit_counts(radius):
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**64, 40, np.uint64)
    prints = np.concatenate([prints, prints[:30] ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)), prints[:9] ^ np.uint64(7), prints[:9] ^ np.uint64(15 << 60)])
    near = np.unpackbits(simhash.near_masks(prints, radius).view(np.uint8), axis=1, bitorder="little")[:, :len(prints)]
    assert np.array_equal(near, np.bitwise_count(prints[:, None] ^ prints) <= radius)


@pytest.mark.parametrize("part_rows", [2048, 40])
def test_groups_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(40):
        texts.append(rng.choices(words, k=rng.randint(1, 300)))
        for _ in range(rng.choice([0, 0, 3, 20])):
            copy = list(rng.choice(texts[-5:]))
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    rows = [(i * 7, " ".join(t), "x") for i, t in enumerate(texts)] + [(5, None, "x"), (6, "", "x"), (8, " \n", "x"), (None, "w1", "x")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string").repartition(3)).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint((t or "").encode()) for i, t, _ in rows if i is not None}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(links, prints)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got if r.doc_id is not None} == {i: (prints[i], expected[i]) for i in prints}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (1, "A b c  d"), (2, "other words entirely here"), (9, None), (4, "")], "doc_id long, text string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (559, 20)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 20 for i in range(500, 560)}
