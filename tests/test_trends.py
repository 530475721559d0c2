"""Shifts of a column's values, against a comparison number by number."""

import math
import random

import pytest

from lakeload.plans import trends


def test_drift_by_definition(spark):
    rng = random.Random(2)
    files = {"a": [0.0, -0.0, 1.0], "b": [rng.gauss(0, 1) for _ in range(40)], "c": [rng.gauss(1, 2) for _ in range(30)] + [math.nan, None], "d": [None], "e": [5.0], "f": [6.0]}
    rows = spark.createDataFrame([(f, x) for f, xs in files.items() for x in xs], "source_file string, v double")
    got = {r.source_file: (r.prev_file, r.n, r.prev_n, r.drift) for r in trends.value_drift(rows, ["v"]).collect()}

    def known(f):
        return [x for x in files[f] if x is not None and x == x]

    for before, f in zip("abcde", "bcdef"):
        a, b = known(f), known(before)
        want = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b) if a and b else None
        assert got[f] == (before, len(a), len(b), want if want is None else pytest.approx(want))
    assert "a" not in got and got["f"][3] == 1
