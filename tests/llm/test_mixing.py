import re
from collections import defaultdict

from marketlake.llm import mixing


def rows():
    out = [(i, f"w{i} " * (1 + i % 37), "big", 1) for i in range(600)]
    out += [(1000 + i, "a b\tc\x0bd " * 3, "mid", 1) for i in range(40)] + [(2000, "one two", "small", 1)]
    return out + [(3000, None, None, 1), (3001, "x y z", None, 1), (3002, "", "empty", 1), (3003, "long " * 5000, "big", 1)]


def filled(sizes, weights, epochs=3):
    """Clamp and share again until no target is above its cap."""
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s: epochs * sizes[s] for s in free if share[s] >= epochs * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


def test_targets_and_taken_words(spark):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, target int").repartition(5)
    got = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in data)
    sizes, taken = defaultdict(int), defaultdict(int)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in data}
    for i, _, source, _ in data:
        sizes[source] += words[i]
    order = sorted(s for s in sizes if s is not None) + [None]
    expected = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for r in got:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[r.source]
        assert abs(r.target - expected[r.source]) < 1e-6 and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    again = mixing.mix_sources(docs.repartition(2), mixing.cycled_weights(docs)).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, mixing.cycled_weights(docs)).count() == 0
