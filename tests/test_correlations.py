"""Return correlations do not depend on how symbols are dealt into blocks."""

from __future__ import annotations

import itertools

import numpy as np

from marketlake.operators.bars import return_correlations


def test_blocks_give_the_correlations_of_each_pair(spark):
    rng = np.random.default_rng(3)
    series = {f"S{i:02d}": {d: float(r) for d, r in enumerate(rng.normal(0.001, 0.02, 90)) if rng.random() < 0.9} for i in range(23)}
    series["FLAT"] = dict.fromkeys(range(90), 0.01)
    series["NEARLY"] = {d: 0.01 + 1e-9 * (d % 7) for d in range(90)}
    series["SHORT"] = {d: 0.1 * d for d in range(20)}
    returns = spark.createDataFrame([(s, f"{d:03d}", r) for s, own in series.items() for d, r in own.items()], "symbol string, day string, ret double")
    runs = {1: [s for s in series if s < "S12"], 2: [s for s in series if s > "S08"] + ["UNKNOWN"]}
    symbols = spark.createDataFrame([(run, s) for run, own in runs.items() for s in own], "run_id int, symbol string")
    want = {}
    for a, b in {pair for own in runs.values() for pair in itertools.combinations(sorted(own), 2)}:
        days = sorted(series.get(a, {}).keys() & series.get(b, {}).keys())
        if len(days) >= 60:
            x, y = ([series[s][d] for d in days] for s in (a, b))
            want[a, b] = (len(days), None if "FLAT" in (a, b) else np.corrcoef(x, y)[0, 1])
    for block in (4, 1000):
        got = {(r.symbol_a, r.symbol_b): (r.days, r["corr"]) for r in return_correlations(returns, symbols, block=block).collect()}
        assert got.keys() == want.keys()
        for pair, (days, corr) in want.items():
            assert got[pair][0] == days
            assert got[pair][1] is None if corr is None else abs(got[pair][1] - corr) < 1e-6, pair
