"""Reports whose figures are worked out by hand from a small made-up study."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import tempfile

import pytest

from gridmetrics import jobs
from gridmetrics.plans import reports
from gridmetrics.study import Study
from tests.worked_study import HOURS, START, worked_study


@pytest.fixture(scope="module")
def study(spark):
    return worked_study(spark)


def values(df, *columns: str, where: str = "true") -> dict:
    """The last of some columns by the others."""
    rows = df.where(where).select(*columns).collect()
    out = {tuple(r)[:-1] if len(r) > 2 else r[0]: r[-1] for r in rows}
    assert len(out) == len(rows), "keys repeat"
    return out


def test_subtechnology_dispatch(study):
    got = {(r.region, r.timestamp): r for r in jobs.subtechnology_dispatch(study).where("model = 'Base r1' and sub_technology = 'Coal big'").collect()}
    coal = [got["North", t] for t in HOURS]
    assert [r.generation_mw for r in coal] == [70, 60, 80, 75]
    assert [r.undispatched_mw for r in coal] == [20, 30, 0, 15]     # clamped where output exceeds what was available
    assert [r.ramp1_mw for r in coal] == [0, -10, 20, -5] and [r.ramp3_mw for r in coal] == [0, 0, 0, 5]
    assert [got["South", t].generation_mw for t in HOURS] == [0] * 4  # present in the scenario, absent from the region
    assert [got["Overall", t].undispatched_mw for t in HOURS] == [20, 30, 0, 15]


def test_subtechnology_fleet_shows_cofiring_plants_apart(study):
    fleet = jobs.subtechnology_fleet(study)
    assert values(fleet, "model", "category", "sub_technology", "generation_gwh", where="region = 'North'") == {
        ("Base r1", "Cofiring", "Cofiring"): 1000, ("Base r1", "Wind", "Wind onshore"): 500,
        ("Alt r2", "Coal", "Coal big"): 600, ("Alt r2", "Wind", "Wind onshore"): 900}
    assert values(fleet, "model", "capacity_mw", where="region = 'South'") == {"Base r1": 50, "Alt r2": 50}


def test_generation_duration_by_region(study):
    curve = jobs.generation_duration_by_region(study).where("model = 'Base r1' and category = 'Coal'").orderBy("region", "rank").collect()
    assert [(r.region, r["rank"], r.generation_mw, r.normalised) for r in curve] == [
        ("North", 0, 80, 0.4), ("North", 1, 75, 0.375), ("North", 2, 70, 0.35), ("North", 3, 60, 0.3), *[("South", k, 0, None) for k in range(4)]]


def test_curtailment_by_region_daily(study):
    rows = {r.region: r for r in jobs.curtailment_by_region_daily(study).where("model = 'Base r1'").collect()}
    assert {k: (r.available_gwh, r.generation_gwh) for k, r in rows.items()} == {"North": (0.22, 0.205), "South": (0, 0), "Overall": (0.22, 0.205)}
    assert rows["North"].curtailed_share == pytest.approx(15 / 220) and rows["South"].curtailed_share is None


def test_unshifted_net_load_ramps(study):
    # native demand with unserved energy, less available wind: 70, 70, 90, 70
    got = values(jobs.unshifted_net_load_ramps(study), "timestamp", "ramp1_mw", where="model = 'Base r1' and region = 'North'")
    assert [got[t] for t in HOURS] == [0, 0, 20, -20]


def test_line_flow_series(study):
    flows = jobs.line_flow_series(study).where("model = 'Base r1'")
    for level, name in (("line", "L1"), ("corridor", "North-South")):
        got = values(flows, "timestamp", "loading_pct", where=f"level = '{level}' and name = '{name}'")
        assert [got[t] for t in HOURS] == [50, 50, 0, None]  # 50 of 100, 20 of 40 back, none, no limit


def test_series_completeness(spark, study):
    hole = f"timestamp between timestamp_ntz'{HOURS[1]}' and timestamp_ntz'{HOURS[2]}'"
    gap = study.table("interval_results").where(f"not (model = 'Base r1' and name = 'Wind1' and property = 'Generation' and {hole})")
    holed = Study.from_frames(spark, interval_results=gap, entities=study.table("entities"))
    assert [tuple(r) for r in jobs.series_completeness(holed).collect()] == [
        ("Base r1", "generators", "Wind1", "Generation", 4, 2, HOURS[1], 2, HOURS[1])]
    assert jobs.series_completeness(study).count() == 0


def test_scenarios_of_different_years_meet_on_one_calendar(study):
    rows = {(r.model, r.timestamp): r for r in jobs.hourly_scenario_comparison(study).collect()}
    # The year is that of Base, whose name sorts last; Alt, the first by name, is the reference.
    assert {t for _, t in rows} == set(HOURS) and len(rows) == 8
    assert [rows["Base r1", t].load_mw for t in HOURS] == [120, 140, 180, 150]
    assert [rows["Base r1", t].load_delta_mw for t in HOURS] == [60, 70, 90, 75]
    assert [rows["Alt r2", t].net_load_delta_mw for t in HOURS] == [0] * 4


def test_full_costs_and_cost_per_mwh(study):
    costs = jobs.full_system_costs(study)
    fixed = values(costs, "category", "cost_musd", where="model = 'Base r1' and component = 'FO&M'")
    assert fixed == {"Coal": 2.0, "Wind": 0.0, "Gas": 0.25}  # 200 MW x 10, 300 x 0, 50 x 5 thousand
    assert {(r.model, r.component, r.cost_musd) for r in costs.where("is_penalty").collect()} == {("Base r1", "Ramp Up Cost", 0.1), ("Alt r2", "Ramp Up Cost", 0.0)}
    keys = ["model", "region", "category", "component", "cost_musd"]
    plain = costs.where("not is_penalty and component != 'FO&M'").select(keys)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, jobs.total_costs(study).select(keys).collect()))
    per_mwh = {(r.model, r.category): (r.lcoe_usd_per_mwh, r.lcoe_with_fom_usd_per_mwh) for r in jobs.levelised_cost_by_region(study).collect()}
    total = {k: sum(v for (m, c, _), v in values(jobs.total_costs(study), "model", "category", "component", "cost_musd").items() if (m, c) == k)
             for k in per_mwh}
    assert per_mwh["Base r1", "Gas"] == (None, None)
    assert per_mwh["Base r1", "Coal"] == pytest.approx((total["Base r1", "Coal"], total["Base r1", "Coal"] + 2))  # of 1000 GWh
    assert per_mwh["Alt r2", "Wind"][0] == pytest.approx(1000 * total["Alt r2", "Wind"] / 900)


def test_savings_by_component_mirror_and_add_up(study):
    rows = {(r.cost_set, r.ref, r.component): r for r in jobs.cost_savings_by_component(study).collect()}
    assert {k[0] for k in rows} == {"operating", "total"}
    for (kind, ref, component), r in rows.items():
        assert r.saving_musd == pytest.approx(-rows[kind, r.model, component].saving_musd)
    total = values(jobs.total_costs(study).groupBy("model").sum("cost_musd"), "model", "sum(cost_musd)")
    saved = sum(r.saving_musd for (kind, ref, _), r in rows.items() if kind == "total" and ref == "Base r1")
    assert saved == pytest.approx(total["Base r1"] - total["Alt r2"])
    shares = sum(r.saving_rel for (kind, ref, _), r in rows.items() if kind == "total" and ref == "Base r1")
    assert shares == pytest.approx(saved / total["Base r1"])


def test_scenarios_beside_the_one_that_sheds_most(study):
    rows = {(r.metric, r.dimension, r.key_value, r.model): r for r in jobs.compare_scenarios(study).collect()}
    coal = rows["generation", "category", "Coal", "Alt r2"]
    assert (coal.value, coal.delta, coal.delta_rel) == (600, -400, -0.4)
    assert rows["unserved", "region", "North", "Alt r2"].delta == -3
    assert all(r.delta == 0 for (*_, model), r in rows.items() if model == "Base r1")
    for metric in ("generation", "capacity", "cost", "co2"):
        for dimension in ("region", "category"):
            parts = sum(r.delta for (m, d, k, model), r in rows.items() if (m, d, model) == (metric, dimension, "Alt r2") and k != "Overall")
            assert parts == pytest.approx(rows[metric, dimension, "Overall", "Alt r2"].delta)


def test_dispatch_in_the_same_week(study):
    rows = jobs.stack_around_reference_event(study, day=3, days=2).collect()
    found = {(r.anchor, r.anchor_date, r.model) for r in rows}
    # Base sheds load on 1 January 2040, when Alt has no data; 3 January lies in both scenarios' own years.
    assert found == {("reference", START.date(), "Base r1"), ("date", dt.date(2040, 1, 3), "Base r1"), ("date", dt.date(2041, 1, 3), "Alt r2")}
    same = {(r.timestamp, r.series): r.value_gw for r in rows if r.anchor == "reference"}
    assert same == values(jobs.stack_around_events(study), "timestamp", "series", "value_gw", where="model = 'Base r1'")


def test_wide_tables_in_reading_order(study):
    dest = tempfile.mkdtemp(prefix="reports-") + "/tables"
    cells = jobs.ordered_report_tables(study, dest).where("report = 'generation'").orderBy("row_no", "column_no").collect()
    assert [(r.model, r.category, r.value, r.units) for r in cells] == [
        ("Alt r2", "Coal", 600, "GWh"), ("Alt r2", "Gas", 100, "GWh"), ("Alt r2", "Wind", 900, "GWh"),
        ("Base r1", "Coal", 1000, "GWh"), ("Base r1", "Gas", 0, "GWh"), ("Base r1", "Wind", 500, "GWh")]
    (path,) = glob.glob(f"{dest}/generation/*.csv")
    with open(path, newline="") as f:
        assert list(csv.reader(f)) == [["model", "Coal", "Gas", "Wind", "units"], ["Alt r2", "600.0", "100.0", "900.0", "GWh"], ["Base r1", "1000.0", "0.0", "500.0", "GWh"]]


def test_written_reports_hold_values_and_units(study):
    dest = tempfile.mkdtemp(prefix="reports-") + "/annual"
    table = jobs.annual_load(study)
    reports.write_report(table, dest, "GWh")
    back = reports.read_report(study.spark, dest, table)
    assert {(r.model, r.region, r.load_gwh, r.units) for r in back.collect()} == {("Base r1", "North", 1500, "GWh"), ("Alt r2", "North", 1500, "GWh")}
    with pytest.raises(Exception, match="(?i)already exists"):
        reports.write_report(table, dest, "GWh")


def test_scorecard_gathers_tables_with_units(study):
    got = {(r.metric, r.model, r.key): (r.value, r.units) for r in jobs.scenario_scorecard(study).collect()}
    assert got["load", "Base r1", "North"] == (1500, "GWh")
    assert got["generation", "Alt r2", "North|Wind"] == (900, "GWh")
    assert got["unserved_energy", "Base r1", "North"] == (3, "GWh")


def test_inertia_and_ramps_by_subtechnology(study):
    # Coal: units generating / units x capacity x 2 s = 100, 200, 200, 200; gas: 100, 100, 0, 100.  The lowest two hours are 0 and 2.
    got = values(jobs.inertia_contribution(study, 2), "model", "sub_technology", "inertia_mws", where="model = 'Base r1'")
    assert got == {("Base r1", "Coal big"): 300, ("Base r1", "Gas turbine"): 100}
    # Net load in Base: 90, 80, 110, 90.  The steepest hour is the third, in which coal rises by 20.
    got = values(jobs.ramp_contribution(study, 0.25), "sub_technology", "contribution_mw", where="model = 'Base r1'")
    assert got == {"Coal big": 20, "Wind onshore": 0, "Gas turbine": 0, "DSMshift": pytest.approx(-10)}


def test_services_by_technology_group(study):
    rows = {(r.service, r.group): r for r in jobs.system_services(study).where("model = 'Base r1'").collect()}
    assert (rows["energy", "Thermal"].value, rows["energy", "Wind onshore"].value) == (1000, 500)
    assert rows["energy", "Thermal"].share == pytest.approx(2 / 3)
    assert rows["inertia", "Thermal"].value == 1000 and rows["inertia", "Thermal"].share == 1
    assert rows["spinning_provision", "Thermal"].value == 20
