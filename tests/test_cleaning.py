"""Cleaning rules of the hourly and annual fact tables, on small tables
built here (made up for the test) that hold the odd cases one by one."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridmetrics.study import Study

T0 = dt.datetime(2040, 1, 1, 0, 0)
T1 = dt.datetime(2040, 1, 1, 1, 0)
LEAP = dt.datetime(2040, 2, 29, 5, 0)

RAW_SCHEMA = (
    "model string, phase string, object string, name string, property string, band int, "
    "timestamp timestamp_ntz, value double"
)
ENTITY_SCHEMA = (
    "object_type string, name string, island string, region string, subregion string, category string, "
    "capacity_category string, storage_duration double"
)


@pytest.fixture(scope="module")
def study(spark):
    nan = float("nan")
    raw = [
        # scenario A has ST rows (kept) and LT rows (dropped)
        ("A", "ST", "generators", "G1", "Generation", 1, T0, 10.0),
        ("A", "ST", "generators", "G1", "Generation", 1, T0, 10.0),  # exact repeat
        ("A", "ST", "generators", "G1", "Generation", 2, T0, 5.0),  # second band
        ("A", "LT", "generators", "G1", "Generation", 1, T0, 999.0),
        ("A", "ST", "generators", "G1", "Generation", 1, T1, nan),  # NaN and NULL bands
        ("A", "ST", "generators", "G1", "Generation", 2, T1, None),
        ("A", "ST", "generators", "G1", "Heat Rate", 1, T0, 7.0),  # not on the allow-list
        ("A", "ST", "generators", "G1", "Generation", 1, LEAP, 3.0),  # 29 February
        ("A", "ST", "regions", "FOREIGN_X", "Load", 1, T0, 50.0),  # not in the index
        ("A", "ST", "regions", "R1", "Price", 1, T0, 42.0),  # other objects keep all properties
        ("A", "ST", "batteries", "B1", "Installed Capacity", 1, T0, 400.0),
        ("A", "ST", "batteries", "B2", "Installed Capacity", 1, T0, 400.0),
        # scenario B has only LT rows, which are then used
        ("B", "LT", "generators", "G1", "Generation", 1, T0, 8.0),
        # scenarios C and D share one alias label, so both keep their raw names
        ("C", "ST", "generators", "G1", "Generation", 1, T0, 1.0),
        ("D", "ST", "generators", "G1", "Generation", 1, T0, 2.0),
    ]
    entities = [
        (" generator ", "G1", "I", "R1", "S1", "Wind", "NEW Wind_Onshore 2", None),
        ("Battery", "B1", "I", "R1", "S1", "Storage", "Battery_4h", 4.0),
        ("BATTERY", "B2", "I", "R1", "S1", "Storage", "Battery_4h", 0.0),
        ("Region", "R1", "I", "R1", None, None, None, None),
    ]
    aliases = [("A", "Alpha  "), ("C", "Shared"), ("D", "Shared ")]
    return Study.from_frames(
        spark,
        interval_results=spark.createDataFrame(raw, RAW_SCHEMA),
        annual_results=spark.createDataFrame([], RAW_SCHEMA).drop("band"),
        entities=spark.createDataFrame(entities, ENTITY_SCHEMA),
        scenario_aliases=spark.createDataFrame(aliases, "raw_name string, label string"),
    )


@pytest.fixture(scope="module")
def facts(study):
    rows = study.interval.collect()
    return {(r.model, r.object, r.name, r.property, r.timestamp): r for r in rows}


def test_repeats_count_once_and_bands_sum(facts):
    assert facts[("Alpha", "generators", "G1", "Generation", T0)].value == 15.0


def test_all_missing_bands_give_null(facts):
    assert facts[("Alpha", "generators", "G1", "Generation", T1)].value is None


def test_phase_fallback_and_labels(facts):
    models = {k[0] for k in facts}
    assert models == {"Alpha", "B", "C", "D"}
    assert facts[("B", "generators", "G1", "Generation", T0)].value == 8.0


def test_dropped_rows(facts):
    assert not any(k[3] == "Heat Rate" for k in facts)
    assert not any(k[4] == LEAP for k in facts)
    assert not any(k[2] == "FOREIGN_X" for k in facts)
    assert facts[("Alpha", "regions", "R1", "Price", T0)].value == 42.0


def test_battery_capacity_in_mw(facts):
    assert facts[("Alpha", "batteries", "B1", "Installed Capacity", T0)].value == 100.0
    assert facts[("Alpha", "batteries", "B2", "Installed Capacity", T0)].value is None


def test_attributes_attached(facts):
    r = facts[("Alpha", "generators", "G1", "Generation", T0)]
    assert (r.region, r.category, r.capacity_category) == ("R1", "Wind", "Wind_Onshore")


def test_unindexed_facts_kept_aside(study):
    rows = study.clean_hourly("interval_results", indexed=False).collect()
    assert [(r.model, r.name, r.value) for r in rows] == [("Alpha", "FOREIGN_X", 50.0)]


def test_grid_and_presence_agree_with_facts(study):
    grid = {(r.model, r.timestamp) for r in study.grid.collect()}
    assert grid == {(r.model, r.timestamp) for r in study.interval.collect()}
    present = {(r.model, r.object, r.name, r.property) for r in study.presence.collect()}
    assert present == {(r.model, r.object, r.name, r.property) for r in study.interval.collect()}


def test_repeated_index_entry_is_rejected(spark):
    entities = [("Generator", "G1", "I", "R1", "S1", "Wind", None, None),
                ("generator", "G1", "I", "R2", "S1", "Wind", None, None)]
    s = Study.from_frames(
        spark,
        interval_results=spark.createDataFrame([], RAW_SCHEMA),
        entities=spark.createDataFrame(entities, ENTITY_SCHEMA),
    )
    with pytest.raises(ValueError):
        s.entities


def test_nan_is_not_a_value(facts):
    assert all(r.value is None or not math.isnan(r.value) for r in facts.values())
