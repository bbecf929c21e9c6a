"""Preparing a whole study at once, with an account of every row that came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import feb29
from gridmetrics.settings import GENERATOR_INTERVAL_PROPERTIES
from gridmetrics.sources.facts import by_period, child_object
from gridmetrics.sources.store import stored
from gridmetrics.study import Study, report

COUNTS = ("input_rows", "repeated_rows", "other_phase_rows", "excluded_rows", "unmatched_rows", "kept_rows")


def _account(study: Study, source: str) -> DataFrame:
    """What became of each scenario's rows of one fact table; a row counts once, under the first reason
    that applies to it."""
    raw = study.table(source)
    relation = "child" in raw.columns
    excluded = F.lit(False)
    if source.startswith("interval"):
        dropped = (F.col("object") == "generators") & ~F.col("property").isin(*GENERATOR_INTERVAL_PROPERTIES)
        excluded = feb29("timestamp") if relation else feb29("timestamp") | dropped
    # Most rows differ, so adding them up before the shuffle would only cost memory.
    dealt = by_period(raw, study.tasks(source)) if source.startswith("interval") else raw
    distinct = dealt.groupBy(*[c for c in raw.columns if c != "value"]).agg(F.count(F.lit(1)).alias("n"))
    known = study.entities.where(F.col("object").isNotNull()).select(
        F.col("object").alias("entity_object"), F.col("name").alias("entity"), F.lit(True).alias("known")).distinct()
    scenarios = study.scenarios(source).select(F.col("raw_model").alias("model"), F.col("phase").alias("kept_phase"), F.col("model").alias("label"))
    rows = (
        distinct.withColumn("entity_object", child_object() if relation else F.col("object"))
        .withColumn("entity", F.col("child" if relation else "name"))
        .join(F.broadcast(scenarios), "model").join(F.broadcast(known), ["entity_object", "entity"], "left"))
    fate = (
        F.when(F.col("phase") != F.col("kept_phase"), F.lit("other_phase_rows"))
        .when(excluded, F.lit("excluded_rows")).when(F.col("known").isNull(), F.lit("unmatched_rows")).otherwise(F.lit("kept_rows")))
    return rows.withColumn("fate", fate).groupBy(F.col("model").alias("raw_name"), F.col("label").alias("model")).agg(
        F.sum("n").alias("input_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        *[F.count_if(F.col("fate") == c).alias(c) for c in COUNTS[2:]])


@report
def prepare_study(study: Study) -> DataFrame:
    """Clean and keep every fact table of a study, so that reports read stored facts, and say per table
    and scenario how many rows came in, why some were left out, and how many facts they made.

    Preparing a study again renews only the scenarios whose export changed.  Entities missing
    from the index are kept aside (`study.unmatched(table)`).  A table of which no row matches
    the index is an error, and so is an index with contradicting rows."""
    out = None
    for source, facts in study.fact_tables().items():
        if facts.isEmpty() and not study.table(source).isEmpty():
            raise ValueError(f"no row of {source} matched the entity index")
        study.unmatched(source)
        made = facts.groupBy(F.col("scenario").alias("raw_name")).agg(
            F.count(F.lit(1)).alias("stored_facts"), F.count_if(F.col("value").isNull()).alias("missing_facts"))
        part = _account(study, source).join(made, "raw_name", "left").select(
            F.lit(source).alias("source"), "raw_name", "model", *COUNTS,
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_facts", "missing_facts")])
        out = part if out is None else out.unionByName(part)
    return stored(out, "prepared-rows")
