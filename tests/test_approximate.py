"""Approximate percentiles of net load: each value must be an element of its
series whose sorted position lies within the stated tolerance of the exact
one, checked against a brute-force sort of the same series."""

from __future__ import annotations

import math

from gridmetrics.plans import netload
from gridmetrics.study import Study


def test_approximate_percentiles_within_tolerance(spark, medium_study):
    study = Study.open(spark, medium_study)
    series = {}
    for r in netload.net_load(study).collect():
        series.setdefault((r.model, r.region), []).append(r.net_load_mw)
    got = netload.approx_net_load_quantiles(study).collect()
    assert {(r.model, r.region) for r in got} == set(series)
    for r in got:
        values = sorted(v for v in series[(r.model, r.region)] if v is not None)
        n = len(values)
        exact = math.floor(r.p * (n - 1))
        slack = math.ceil(0.01 * n)
        window = values[max(0, exact - slack): exact + slack + 1]
        assert r.value_mw in window, (r.model, r.region, r.p)
