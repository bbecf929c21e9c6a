"""Series operators against brute-force Python versions, on small series
built here (made up for the test), with ties, NULLs and several series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from gridmetrics.operators.series import (
    duration_curve,
    extremes,
    for_every_scenario,
    lag_difference,
    quantiles_at,
    top_periods,
)
from gridmetrics.plans import netload
from gridmetrics.study import Study

SCHEMA = "model string, region string, timestamp timestamp_ntz, v double"


def _hours(n):
    return [dt.datetime(2040, 1, 1) + dt.timedelta(hours=h) for h in range(n)]


@pytest.fixture(scope="module")
def series(spark):
    rnd = random.Random(7)
    rows = []
    for model in ("m1", "m2"):
        for region in ("A", "B"):
            for t in _hours(30):
                v = float(rnd.choice([1, 2, 2, 3, 5, 8, None]) or 0) if rnd.random() > 0.1 else None
                rows.append((model, region, t, v))
    return rows, spark.createDataFrame(rows, SCHEMA)


def _groups(rows):
    out = {}
    for m, r, t, v in rows:
        out.setdefault((m, r), []).append((t, v))
    return {k: sorted(x) for k, x in out.items()}


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_duration_curve(series, ranges):
    rows, df = series
    got = {}
    for r in duration_curve(df, ["model", "region"], "v", ranges=ranges).collect():
        got.setdefault((r.model, r.region), []).append((r["rank"], r.v))
    for key, pts in _groups(rows).items():
        expected = sorted((v for _, v in pts if v is not None), reverse=True)
        assert [v for _, v in sorted(got[key])] == expected
        assert [k for k, _ in sorted(got[key])] == list(range(len(expected)))


@pytest.mark.parametrize("ranges", [1, 2, 7, 29])
def test_lag_difference_stays_within_series(series, ranges):
    rows, df = series
    filled = df.fillna(0.0, subset=["v"])
    out = lag_difference(filled, ["model", "region"], "v", 3, "d", ranges).collect()
    got = {(r.model, r.region, r.timestamp): r.d for r in out}
    for (m, reg), pts in _groups(rows).items():
        vals = [v or 0.0 for _, v in pts]
        for i, (t, _) in enumerate(pts):
            want = 0.0 if i < 3 else vals[i] - vals[i - 3]
            assert got[(m, reg, t)] == pytest.approx(want)


def test_extremes_take_the_earliest_on_ties(series):
    rows, df = series
    found = extremes(df, ["model", "region"], {"most": ("v", True), "least": ("v", False)}).collect()
    got = {(r.model, r.region, r.metric): (r.value, r["at"]) for r in found}
    for key, pts in _groups(rows).items():
        present = [(t, v) for t, v in pts if v is not None]
        for metric, pick in (("most", max), ("least", min)):
            best = pick(v for _, v in present)
            assert got[*key, metric] == (best, min(t for t, v in present if v == best))


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_all_quantiles_without_interpolation(series, ranges):
    rows, df = series
    quantiles = {"none": 0.0, "lower": 0.25, "half": 0.5, "near half": 0.51, "upper": 0.75, "all": 1.0}
    found = quantiles_at(df, ["model", "region"], "v", quantiles, ranges).collect()
    got = {(r.model, r.region, r.metric): (r.value, r["at"]) for r in found}
    assert len(found) == len(got) == 4 * len(quantiles)
    for key, pts in _groups(rows).items():
        present = [(t, v) for t, v in pts if v is not None]
        ordered = sorted(v for _, v in present)
        for metric, q in quantiles.items():
            value = ordered[math.floor(q * (len(ordered) - 1))]
            assert got[*key, metric] == (value, min(t for t, v in present if v == value))


def test_series_without_a_key_are_series_too(spark):
    rows = [("m", None, t, float(h % 7)) for h, t in enumerate(_hours(20))] + [("m", "A", t, 1.0) for t in _hours(5)]
    df = spark.createDataFrame(rows, SCHEMA)
    for ranges in (1, 4):
        assert duration_curve(df, ["model", "region"], "v", ranges=ranges).where("region IS NULL").count() == 20
        assert lag_difference(df, ["model", "region"], "v", 1, "d", ranges).count() == 25


def test_top_periods(series):
    rows, df = series
    got = {}
    for r in top_periods(df, ["model", "region"], "v", 4).collect():
        got.setdefault((r.model, r.region), set()).add(r.timestamp)
    for key, pts in _groups(rows).items():
        present = sorted(((t, v) for t, v in pts if v is not None), key=lambda p: (-p[1], p[0]))
        assert got[key] == {t for t, _ in present[:4]}


def test_for_every_scenario(spark):
    facts = spark.createDataFrame([("m1", "x"), ("m2", "y"), ("m2", "y")], "model string, name string")
    got = sorted(tuple(r) for r in for_every_scenario(facts.select("name"), facts).collect())
    assert got == [("m1", "x"), ("m1", "y"), ("m2", "x"), ("m2", "y")]


def test_net_load_and_ramps_worked_case(spark):
    """Load 100, 120, 160, 130 with VRE available 30, 60, 70, 50 gives net
    load 70, 60, 90, 80 and ramps 0, -10, 30, -10 (one hour) and 0, 0, 0, 10
    (three hours); the day's peak load is 160."""
    hours = _hours(4)
    raw = []
    for t, load, vre in zip(hours, (100.0, 120.0, 160.0, 130.0), (30.0, 60.0, 70.0, 50.0)):
        raw.append(("S", "ST", "regions", "R1", "Customer Load", 1, t, load))
        raw.append(("S", "ST", "generators", "W1", "Available Capacity", 1, t, vre))
    schema = ("model string, phase string, object string, name string, property string, band int, "
              "timestamp timestamp_ntz, value double")
    ents = [("Region", "R1", "R1", None), ("Generator", "W1", "R1", "Wind")]
    study = Study.from_frames(
        spark,
        interval_results=spark.createDataFrame(raw, schema),
        entities=spark.createDataFrame(ents, "object_type string, name string, region string, category string"),
    )
    net = {(r.region, r.timestamp): r.net_load_mw for r in netload.net_load(study).collect()}
    assert [net[("R1", t)] for t in hours] == [70.0, 60.0, 90.0, 80.0]
    assert [net[("Overall", t)] for t in hours] == [70.0, 60.0, 90.0, 80.0]
    ramps = {r.timestamp: r for r in netload.net_load_ramps(study).where("region = 'R1'").collect()}
    assert [ramps[t].ramp1_mw for t in hours] == [0.0, -10.0, 30.0, -10.0]
    assert [ramps[t].ramp3_mw for t in hours] == [0.0, 0.0, 0.0, 10.0]
    assert [ramps[t].ramp1_pct for t in hours] == pytest.approx([0.0, -6.25, 18.75, -6.25])
