"""Report sets written as CSV files with a units column.

`write_report` adds a constant `units` column and writes a CSV with a header;
large regional series are written with one folder per scenario.  The report
sets gather the annual and the hourly metrics a study publishes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmetrics.plans import adequacy, composites, costs, demand, generation, netload, renewables, trade
from gridmetrics.study import Study

Report = tuple[str, Callable[[Study], DataFrame], str, str, bool]

# (report name, metric, value column, units, one folder per scenario)
ANNUAL_REPORTS: tuple[Report, ...] = (
    ("load_by_region", demand.annual_load, "customer_load_gwh", "GWh", False),
    ("unserved_energy_by_region", demand.annual_unserved_energy, "use_gwh", "GWh", False),
    ("generation_by_tech_region", generation.annual_generation, "generation_gwh", "GWh", False),
    ("re_share_by_region", renewables.renewable_shares, "re_share", "-", False),
    ("vre_share_by_region", renewables.renewable_shares, "vre_share", "-", False),
    ("unit_starts_by_tech", generation.unit_starts, "starts", "starts", False),
    ("transmission_losses", trade.transmission_losses, "loss_gwh", "GWh", False),
    ("vre_curtailment_rate", renewables.vre_curtailment_rate, "curtailment_pct", "%", False),
    ("re_curtailment_rate", renewables.re_curtailment_rate, "rate_pct", "%", False),
    ("corridor_capacity", trade.corridor_capacity, "export_limit_mw", "MW", False),
    ("corridor_net_exports", trade.corridor_flows, "net_gwh", "GWh", False),
    ("installed_capacity", generation.installed_capacity, "capacity_mw", "MW", False),
    ("capacity_factor", generation.capacity_factor, "capacity_factor", "-", False),
    ("co2_by_tech_region", costs.co2_emissions, "co2_mt", "Mt", False),
)

INTERVAL_REPORTS: tuple[Report, ...] = (
    ("load_by_region_ts", demand.load_series, "load_mw", "MW", True),
    ("generation_by_tech_ts", generation.generation_series, "generation_mw", "MW", True),
    ("vre_curtailment_ts", renewables.vre_curtailment_series, "curtailed_mw", "MW", True),
    ("net_load_ts", netload.net_load, "net_load_mw", "MW", True),
    ("net_load_ramps_ts", netload.net_load_ramps, "ramp1_mw", "MW", True),
    ("system_inertia_ts", adequacy.system_inertia, "inertia_low", "MW.s", True),
    ("outages_by_tech_ts", generation.outage_series, "outage_mw", "MW", True),
    ("days_of_interest", composites.days_of_interest, "value", "mixed", False),
)


def write_report(df: DataFrame, path: str, units: str, per_scenario: bool = False) -> None:
    out = df.withColumn("units", F.lit(units)).write.mode("errorifexists").option("header", True)
    if per_scenario:
        out = out.partitionBy("model")
    out.csv(path)


def _long(df: DataFrame, report: str, value: str, units: str) -> DataFrame:
    keys = [c for c in df.columns if c not in ("model", value) and dict(df.dtypes)[c] in ("string", "date", "timestamp_ntz", "bigint", "int")]
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    return df.select(F.lit(report).alias("report"), "model", key.alias("key"),
                     F.col(value).cast("double").alias("value"), F.lit(units).alias("units"))


def read_report(spark, path: str, like: DataFrame) -> DataFrame:
    """Read a written report back with the schema it was written with."""
    schema = T.StructType([*like.schema.fields, T.StructField("units", T.StringType())])
    return spark.read.schema(schema).option("header", True).csv(path)


def write_report_set(study: Study, reports: tuple[Report, ...], dest: str) -> DataFrame:
    """Write each report under `dest/<report>` and return all of them as one
    long table (report, model, key, value, units), read back from the written
    files so no report is computed twice."""
    out = None
    for name, metric, value, units, per_scenario in reports:
        df = metric(study)
        path = f"{dest.rstrip('/')}/{name}"
        write_report(df, path, units, per_scenario)
        written = read_report(study.spark, path, df).select(*df.columns)
        part = _long(written, name, value, units)
        out = part if out is None else out.unionByName(part)
    return out
