"""The entity index: one row per entity and object type with its attributes
(geography, technology, cost and inertia constants, line ends, kinds)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.functions import norm_object_type, simplify_technology
from gridmetrics.settings import OBJECT_TYPES

ATTRIBUTES = (
    "island",
    "region",
    "subregion",
    "category",
    "capacity_category",
    "weo_tech",
    "cost_tech",
    "cofiring",
    "cofiring_category",
    "storage_duration",
    "inertia_low",
    "inertia_hi",
    "vom",
    "ramp_cost",
    "capex",
    "fom",
    "reg_from",
    "reg_to",
    "kind",
)


def _object_of_type() -> F.Column:
    """Singular normalised object type -> plural result object name."""
    pairs = []
    for plural, singular in OBJECT_TYPES.items():
        pairs += [F.lit(singular), F.lit(plural)]
    return F.create_map(*pairs)


def prepare_entities(raw: DataFrame) -> DataFrame:
    """Normalise the entity index.

    Adds `obj_type` (lower-case, trimmed object type) and `object` (the result
    object the type describes), removes exact repeated rows and simplifies the
    sub-technology label.  Columns missing from the input are added as NULL.
    """
    cols = set(raw.columns)
    df = raw
    for a in ATTRIBUTES:
        if a not in cols:
            dtype = "double" if a in (
                "storage_duration", "inertia_low", "inertia_hi", "vom", "ramp_cost", "capex", "fom"
            ) else "string"
            df = df.withColumn(a, F.lit(None).cast(dtype))
    df = df.select("object_type", "name", *ATTRIBUTES).dropDuplicates()
    return df.select(
        norm_object_type("object_type").alias("obj_type"),
        _object_of_type()[norm_object_type("object_type")].alias("object"),
        "name",
        *[simplify_technology(a).alias(a) if a == "capacity_category" else F.col(a) for a in ATTRIBUTES],
    )


def repeated_entities(entities: DataFrame) -> DataFrame:
    """(obj_type, name) pairs listed more than once with different attributes."""
    return entities.groupBy("obj_type", "name").count().where("count > 1")


def check_entity_index(entities: DataFrame) -> None:
    """Reject an index in which one type and name carry conflicting rows.

    Exact repeated rows were already removed by `prepare_entities`; anything
    left would duplicate facts in every join, so it is an error.
    """
    bad = repeated_entities(entities).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['obj_type']}/{r['name']}" for r in bad)
        raise ValueError(f"entity index repeats type and name with different attributes: {listed}")
