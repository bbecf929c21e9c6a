"""A made-up study of two scenarios, small enough to work its figures out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from gridmetrics.study import Study

START = dt.datetime(2040, 1, 1)
HOURS = [START + dt.timedelta(hours=h) for h in range(4)]
FACTS = "model string, phase string, object string, name string, property string, timestamp timestamp_ntz, value double"

# name: (region, technology, sub-technology, fixed cost, co-firing)
PLANTS = {
    "Coal1": ("North", "Coal", "Coal big", 10.0, "Y"),
    "Wind1": ("North", "Wind", "Wind onshore", 0.0, None),
    "Gas1": ("South", "Gas", "Gas turbine", 5.0, None),
}

# Hourly values (MW) of scenario Base; scenario Alt has half the demand and coal, a year later.
HOURLY = {
    ("regions", "North", "Load"): (100, 120, 160, 130), ("regions", "North", "Customer Load"): (100, 120, 150, 130),
    ("regions", "North", "Native Load"): (100, 130, 150, 130), ("regions", "North", "Unserved Energy"): (0, 0, 10, 0),
    ("regions", "South", "Load"): (20, 20, 20, 20), ("regions", "South", "Customer Load"): (20, 20, 20, 20),
    ("regions", "South", "Native Load"): (20, 20, 20, 20), ("regions", "South", "Unserved Energy"): (0, 0, 0, 0),
    ("generators", "Coal1", "Generation"): (70, 60, 80, 75), ("generators", "Coal1", "Available Capacity"): (90, 90, 70, 90),
    ("generators", "Wind1", "Generation"): (30, 50, 70, 55), ("generators", "Wind1", "Available Capacity"): (30, 60, 70, 60),
    ("generators", "Gas1", "Generation"): (20, 20, 20, 20), ("generators", "Gas1", "Available Capacity"): (50, 50, 50, 50),
    ("generators", "Coal1", "Units"): (2, 2, 2, 2), ("generators", "Coal1", "Units Generating"): (1, 2, 2, 2),
    ("generators", "Coal1", "Installed Capacity"): (100, 100, 100, 100),
    ("generators", "Gas1", "Units"): (1, 1, 1, 1), ("generators", "Gas1", "Units Generating"): (1, 1, 0, 1),
    ("generators", "Gas1", "Installed Capacity"): (50, 50, 50, 50),
}
HALVED = {"North", "South", "Coal1"}

# Annual values of Base and Alt.
ANNUAL = {
    ("Coal1", "Generation"): (1000, 600), ("Wind1", "Generation"): (500, 900), ("Gas1", "Generation"): (0, 100),
    ("Coal1", "Installed Capacity"): (200, 200), ("Wind1", "Installed Capacity"): (300, 400), ("Gas1", "Installed Capacity"): (50, 50),
    ("Coal1", "Fuel Cost"): (5000, 3000), ("Gas1", "Fuel Cost"): (0, 2000), ("Wind1", "Annualized Build Cost"): (1000, 4000),
    ("Coal1", "Ramp Up Cost"): (100, 0),
}
LINES = {"Flow": (50, -20, 0, 30), "Export Limit": (100, 100, 100, 0), "Import Limit": (-40, -40, -40, -40)}


def worked_study(spark: SparkSession) -> Study:
    hourly, lines = [], []
    for model, year, share in (("Base r1", 0, 1.0), ("Alt r2", 366, 0.5)):
        for h, at in enumerate(HOURS):
            at += dt.timedelta(days=year)
            hourly += [(model, "ST", o, n, p, at, v[h] * (share if n in HALVED else 1.0)) for (o, n, p), v in HOURLY.items()]
            lines += [(model, "ST", "lines", "L1", p, at, float(v[h])) for p, v in LINES.items()]
    annual = [(model, "ST", "generators", n, p, START, float(v[i]), "-")
              for i, model in enumerate(("Base r1", "Alt r2")) for (n, p), v in ANNUAL.items()]
    annual += [(model, "ST", "nodes", "North1", p, START, v, "GWh")
               for model, use in (("Base r1", 3.0), ("Alt r2", 0.0)) for p, v in (("Load", 1500.0), ("Customer Load", 1400.0), ("Unserved Energy", use))]
    entities = [("Generator", n, r, c, s, f, cofiring, "Cofiring" if cofiring else None, 2.0, 4.0, None, None)
                for n, (r, c, s, f, cofiring) in PLANTS.items()]
    entities += [("Region", r, r, *[None] * 9) for r in ("North", "South")] + [("Node", "North1", "North", *[None] * 9)]
    entities += [("Line", "L1", *[None] * 8, "North", "South")]
    return Study.from_frames(
        spark,
        interval_results=spark.createDataFrame([(*r[:5], 1, *r[5:]) for r in hourly], FACTS.replace("timestamp timestamp", "band int, timestamp timestamp")),
        interval_line_results=spark.createDataFrame([(*r[:5], 1, *r[5:]) for r in lines], FACTS.replace("timestamp timestamp", "band int, timestamp timestamp")),
        annual_results=spark.createDataFrame(annual, FACTS + ", unit string"),
        annual_relations=spark.createDataFrame(
            [("Base r1", "ST", "emissions_generators", "CO2", "Coal1", "Production", START, 900.0),
             ("Alt r2", "ST", "emissions_generators", "CO2", "Coal1", "Production", START, 540.0)],
            "model string, phase string, object string, parent string, child string, property string, timestamp timestamp_ntz, value double"),
        interval_relations=spark.createDataFrame(
            [("Base r1", "ST", "reserves_generators", "Spinning_Up", "Gas1", p, at, v) for at in HOURS for p, v in (("Provision", 5.0), ("Available Response", 8.0))],
            "model string, phase string, object string, parent string, child string, property string, timestamp timestamp_ntz, value double"),
        entities=spark.createDataFrame(
            entities, "object_type string, name string, region string, category string, capacity_category string, fom double, cofiring string, "
                      "cofiring_category string, inertia_low double, inertia_hi double, reg_from string, reg_to string"),
        service_groups=spark.createDataFrame([("Coal big", "Thermal"), ("Gas turbine", "Thermal")], "sub_technology string, service_group string"))
