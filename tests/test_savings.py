"""Savings against a direct least-squares fit per year."""

from __future__ import annotations

import datetime as dt

import numpy as np

from aquaspark.plans import ingest, savings


def test_savings_equal_direct_fits(spark):
    rng, rows, expected = np.random.default_rng(5), [], {}
    for year, free in ((2020, 60), (2021, 6), (2022, 5), (2023, 0)):
        x = rng.normal(15, 4, (free + 30, 5))
        level = np.array([i % 2 for i in range(free)] + [2, 3, 3] * 10)
        y = 100 + x @ [3.0, 1.0, 2.0, -1.0, -0.5] + rng.normal(size=len(x)) - 9 * (level > 1)
        rows += [("a", dt.date(year, 1, 1) + dt.timedelta(i), int(level[i]), float(y[i]), *map(float, x[i])) for i in range(len(x))]
        ones = np.column_stack([np.ones(len(x)), x])
        fit = np.linalg.lstsq(ones[:free], y[:free], rcond=None)[0] if free > 5 else None
        for k in (2, 3):
            mean = None if fit is None else (ones[level == k] @ fit).mean()
            expected[year, k] = ((level == k).sum(), y[level == k].mean(), mean, None if mean is None else 1 - y[level == k].mean() / mean)
    rows.append(("a", dt.date(2020, 12, 1), 3, 1.0, None, 1.0, 1.0, 1.0, 1.0))
    frame = spark.createDataFrame(rows, "zone string, date date, level int, demand double, " + ", ".join(f"{c} double" for c in savings.WEATHER))
    found = {(r.year, r.level): tuple(r)[3:] for r in savings.savings(frame).collect()}
    assert found.keys() == expected.keys()
    for key, right in expected.items():
        assert all(a is b if a is None or b is None else np.isclose(a, b) for a, b in zip(found[key], right)), (key, found[key], right)


def test_savings_of_the_tables(spark, tables):
    rows = savings.restriction_savings(spark, tables).collect()
    assert rows and all(r.level > 1 and r.n_days > 0 for r in rows)
    assert {r.zone for r in rows} <= {r.zone for r in ingest.zones_of(spark, tables).collect()}
