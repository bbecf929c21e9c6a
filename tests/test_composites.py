"""Laws of the composite reports whose output is not fixed further, checked
against brute-force values computed from the simpler reports they build on."""

from __future__ import annotations

import pytest

from gridmetrics.plans import composites, netload
from gridmetrics.study import Study


@pytest.fixture(scope="module")
def study(spark, medium_study):
    return Study.open(spark, medium_study)


def test_stress_days_agree_with_the_net_load_series(study):
    net = {}
    for r in netload.net_load(study).where("region = 'Overall'").collect():
        net.setdefault(r.model, []).append((r.timestamp, r.net_load_mw))
    got = {(r.model, r.metric): (r.value, r.at) for r in composites.days_of_interest(study).collect()}
    for model, pts in net.items():
        top = max(v for _, v in pts)
        low = min(v for _, v in pts)
        assert got[(model, "net_load_max")][0] == pytest.approx(top)
        assert got[(model, "net_load_max")][1] == min(t for t, v in pts if v == top)
        assert got[(model, "net_load_min")][0] == pytest.approx(low)
        assert got[(model, "net_load_min")][1] == min(t for t, v in pts if v == low)
        q = [got[(model, m)][0] for m in ("net_load_min", "net_load_q25", "net_load_q50", "net_load_q75", "net_load_max")]
        assert q == sorted(q)


def test_service_shares_add_up_to_one(study):
    totals = {}
    for r in composites.system_services(study).collect():
        if r.share is not None:
            totals[(r.model, r.service)] = totals.get((r.model, r.service), 0.0) + r.share
    assert totals
    for key, total in totals.items():
        assert total == pytest.approx(1.0), key
