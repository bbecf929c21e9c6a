"""Operation reports on a small made-up study with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from gridmetrics import jobs
from gridmetrics.plans.operation import _medoids, _mix, shortage_events
from gridmetrics.study import Study
from tests.worked_study import FACTS, HOURS, START, worked_study

HOURLY = FACTS.replace("timestamp timestamp", "band int, timestamp timestamp")


def facts(spark, series: dict[tuple, tuple], start: dt.datetime = START, step: float = 1.0, model: str = "S"):
    """Hourly rows of (object, name, property) -> values; None leaves a period out."""
    return spark.createDataFrame(
        [(model, "ST", o, n, p, 1, start + dt.timedelta(hours=step * h), float(v)) for (o, n, p), vs in series.items() for h, v in enumerate(vs) if v is not None], HOURLY)


def entities(spark, *rows: tuple):
    return spark.createDataFrame(rows, "object_type string, name string, region string, category string, storage_duration double")


@pytest.fixture(scope="module")
def study(spark):
    return worked_study(spark)


def test_shortage_events_and_reliability(spark):
    use = {("regions", "A", "Unserved Energy"): (0, 5, 7, 0, 12, 0, 3, 3), ("regions", "B", "Unserved Energy"): (0,) * 8,
           ("regions", "A", "Customer Load"): (100,) * 8, ("regions", "B", "Customer Load"): (10,) * 8}
    s = Study.from_frames(spark, interval_results=facts(spark, use), entities=entities(spark, ("Region", "A", "A", None, None), ("Region", "B", "B", None, None)))
    hours = [START + dt.timedelta(hours=h) for h in range(8)]
    events = sorted((r.start, r.end, r.hours, r.energy_gwh, r.peak_mw) for r in shortage_events(s).where("region = 'A'").collect())
    assert events == [(hours[1], hours[2], 2, 0.012, 7), (hours[4], hours[4], 1, 0.012, 12), (hours[6], hours[7], 2, 0.006, 3)]
    rows = {r.region: r for r in jobs.reliability_indices(s).collect()}
    a = rows["A"]
    assert (a.shortage_hours, a.shortage_days, a.use_gwh, a.max_use_mw, a.events, a.longest_event_hours) == (5, 1, 0.03, 12, 3, 2)
    assert (a.worst_event_gwh, a.worst_event_start) == (0.012, hours[1])  # the earlier of two equal ones
    assert a.use_share == pytest.approx(30 / 830) and rows["Overall"].use_share == pytest.approx(30 / 910)
    assert (rows["B"].events, rows["B"].worst_event_gwh, rows["B"].worst_event_start, rows["B"].use_share) == (0, 0, None, 0)


def test_shortage_days_hold_all_their_hours(study):
    rows = jobs.shortage_day_dispatch(study).where("model = 'Base r1' and region = 'Overall' and sub_technology = 'Coal big'").collect()
    assert {r.timestamp: (r.generation_mw, r.undispatched_mw, r.outage_mw, r.use_mw) for r in rows} == dict(
        zip(HOURS, [(70, 20, 0, 0), (60, 30, 0, 0), (80, 0, 0, 10), (75, 15, 0, 0)]))


def test_batteries_and_captured_prices(spark):
    rows = {("batteries", "X", "Generation"): (0, 10, 20, None), ("batteries", "X", "Load"): (40, 0, 0, 0), ("batteries", "X", "SoC"): (30, 20, None, 0),
            ("batteries", "X", "Installed Capacity"): (60, 60, 60, 60), ("generators", "X", "Generation"): (5, 5, 5, 5),
            ("regions", "A", "Price"): (10, 50, 100, None)}
    s = Study.from_frames(spark, interval_results=facts(spark, rows), entities=entities(
        spark, ("Battery", "X", "A", "Battery", None), ("Generator", "X", "A", "Gas", None), ("Region", "A", "A", None, None)))
    (b,) = jobs.battery_operation(s).collect()
    assert (b.discharged_gwh, b.charged_gwh, b.efficiency, b.capacity_mwh, b.full_cycles) == (0.03, 0.04, 0.75, 60, 0.5)
    assert (b.max_soc_mwh, b.mean_soc_mwh) == (30, pytest.approx(50 / 3)) and b.earnings_musd == pytest.approx((-400 + 500 + 2000) / 1e6)
    got = {(r.region, r.category): r for r in jobs.capture_prices(s).collect()}
    gas = got["A", "Gas"]
    assert gas.generation_gwh == 0.015 and gas.capture_price == pytest.approx(160 / 3) and gas.value_factor == pytest.approx(1)
    assert got["Overall", "Battery"].capture_price == pytest.approx(2500 / 30)


def test_congested_lines(study):
    (line,) = jobs.line_congestion(study).where("model = 'Base r1'").collect()  # flows 50, -20, 0, 30; the last without a limit
    assert (line.forward_gwh, line.backward_gwh, line.congested_forward_hours, line.congested_share, line.rent_musd) == (0.08, 0.02, 0, 0, None)


def test_half_hourly_scenarios_have_the_same_energy(spark):
    rows = {("regions", "A", "Load"): (100,) * 24, ("generators", "W", "Available Capacity"): (30,) * 24, ("generators", "W", "Generation"): (20,) * 24}
    index = entities(spark, ("Region", "A", "A", None, None), ("Generator", "W", "A", "Wind", None))
    halves = {k: tuple(x for v in vs for x in (v, v)) for k, vs in rows.items()}
    both = facts(spark, rows).union(facts(spark, halves, step=0.5, model="T"))
    got = {(r.model, r.region): tuple(r)[3:] for r in jobs.mixed_resolution_energy(Study.from_frames(spark, interval_results=both, entities=index)).collect()}
    assert got["S", "A"] == (1.0, 2.4, 0, 0.48, 0.72) and got["T", "A"] == (0.5, 2.4, 0, 0.48, 0.72) == got["T", "Overall"]


def test_hourly_beside_annual_results(spark):
    leap = dt.datetime(2040, 2, 29)
    hourly = facts(spark, {("generators", "G", "Generation"): (500,) * 24, ("regions", "A", "Load"): (1,) * 24}, start=leap)
    annual = spark.createDataFrame([("S", "ST", "generators", n, "Generation", START, 10.0, "GWh") for n in ("G", "H")], FACTS + ", unit string")
    s = Study.from_frames(spark, interval_results=hourly, annual_results=annual, entities=entities(
        spark, ("Generator", "G", "A", "Gas", None), ("Generator", "H", "A", "Gas", None), ("Region", "A", "A", None, None)))
    assert {r.name: tuple(r)[4:] for r in jobs.reconcile_interval_with_annual(s).collect()} == {"G": (10, 12, 1, 2, 0.2), "H": (10, None, 1, None, None)}


def test_imports_carry_the_mix_of_their_origin():
    flows = np.array([[0, 50, 0, 0], [0, 0, 30, 0], [0, 0, 0, 0], [0, 20, 0, 0]], float)
    # The first makes 100 at 1.0; the second 50 at 0 and takes 50 from it; the third lives on the second; nothing reaches the last.
    assert _mix(np.array([100.0, 50, 0, 0]), np.array([100.0, 0, 0, 0]), flows) == pytest.approx([1, 0.5, 0.5, np.nan], nan_ok=True)


def test_consumption_intensity(study):
    rows = {(r.region, r.timestamp): (r.own_t_per_gwh, r.used_t_per_gwh) for r in jobs.consumption_co2_intensity(study).where("model = 'Base r1'").collect()}
    own = 70 * 0.9 / 100  # of coal's 900 t for 1000 GWh; wind has none
    assert rows["North", HOURS[0]] == pytest.approx((own, own))
    assert rows["South", HOURS[0]] == pytest.approx((0, 50 * own / 70))  # 20 MW of gas without emissions, 50 MW from the north
    north = 60 * 0.9 / 110
    assert rows["North", HOURS[1]] == pytest.approx((north, 110 * north / 130)) and rows["South", HOURS[1]] == (0, 0)


def test_no_swap_betters_the_chosen_days():
    rng = np.random.default_rng(5)
    profiles = np.concatenate([rng.normal(c, 0.3, (12, 6)) for c in (0, 3, 9)])
    chosen, distance = _medoids(profiles, 4)
    total = distance.min(axis=1).sum()
    every = np.linalg.norm(profiles[:, None] - profiles[None], axis=2)
    for out, into in itertools.product(range(4), range(len(profiles))):
        assert every[:, [*np.delete(chosen, out), into]].min(axis=1).sum() >= total - 1e-6
    assert len(_medoids(profiles[:3], 8)[0]) == 3


def test_representative_days_stand_for_all(small_study, spark):
    rows = jobs.representative_days(spark, small_study, 2).collect()
    for model in {r.model for r in rows}:
        mine = [r for r in rows if r.model == model]
        assert sum(r.weight for r in mine if r.day == r.represented_by) == len(mine)
        assert len({r.represented_by for r in mine}) == 2 and all(r.distance == 0 for r in mine if r.day == r.represented_by)
