"""Series operators.

A *series* here is a long DataFrame keyed by scenario (`model`), some
grouping keys (area, technology, variant) and `timestamp`.  Windows are always
partitioned by the full series key, so no window spans scenarios or areas and
parallelism grows with the number of series; each window partition holds one
series of at most one row per period.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.settings import OVERALL


def domain(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct non-NULL key tuples, e.g. the regions with facts per scenario."""
    out = df.select(*cols).distinct()
    for c in cols:
        out = out.where(F.col(c).isNotNull())
    return out


def for_every_scenario(keys: DataFrame, facts: DataFrame) -> DataFrame:
    """Every distinct row of `keys` repeated for every scenario of `facts`.

    The key rows stay distributed (a shuffle-based distinct); only the list of
    scenario names, one short array, is taken once as a scalar subquery and
    exploded next to each key.  No cross join and no driver round trip."""
    scenarios = facts.agg(F.array_sort(F.collect_set("model"))).scalar()
    return keys.distinct().select(F.explode(scenarios).alias("model"), *keys.columns)


def dense_keys(grid: DataFrame, *domains: DataFrame) -> DataFrame:
    """Every period of a scenario's grid crossed with its key domains.

    Each domain is keyed by `model` and has one row per scenario and key
    value (regions, technologies), bounded by the entity index; the result has exactly the rows a dense report must show.
    """
    out = grid
    for d in domains:
        out = out.join(d, "model")
    return out


def dense_sum(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    dense: DataFrame | None = None,
) -> DataFrame:
    """Σ of each measure per key, with absent measures and absent keys as 0.

    `rows` carries the measure columns (NULL where a row does not count).
    `dense` lists key tuples that must appear even without facts; they are
    added as zero rows to the same aggregation, so there is no extra join.
    """
    agg_in = rows.select(*keys, *measures)
    if dense is not None:
        zeros = dense.select(*keys, *[F.lit(0.0).alias(m) for m in measures])
        agg_in = agg_in.unionByName(zeros)
    return agg_in.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])


def with_total(
    df: DataFrame,
    keys: Sequence[str],
    total_of: str,
    measures: Sequence[str],
    label: str = OVERALL,
    fn=F.sum,
) -> DataFrame:
    """Append rows where `total_of` is `label` and measures are summed over it."""
    rest = [k for k in keys if k != total_of]
    tot = df.groupBy(*rest).agg(*[fn(m).alias(m) for m in measures]).withColumn(total_of, F.lit(label))
    return df.unionByName(tot.select(*df.columns))


def with_totals(
    df: DataFrame, keys: Sequence[str], totals: dict[str, str], measures: Sequence[str]
) -> DataFrame:
    """Totals over several keys including their crosses (Overall/Total)."""
    out = df
    for col, label in totals.items():
        out = with_total(out, keys, col, measures, label)
    return out


def _per_series(df: DataFrame, per_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """df with the columns of a table that has one row per series; NULL keys match each other."""
    small = per_series.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in per_series.columns if c not in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return df.join(small, same).drop(*[f"_key_{k}" for k in keys])


def in_ranges(df: DataFrame, keys: Sequence[str], by: str, ranges: int, descending: bool = False) -> DataFrame:
    """Cut each series into ranges of `by` that hold about equally many rows.

    Adds _range (from 0, in sort order), _starts (how many rows of the series come before
    each range) and _rows (how many it has).  Equal values share a range.  The cuts come
    from a mergeable sketch, the counts are exact: no series is gathered in one task."""
    ranges = max(ranges, 2)
    parts = [i / ranges for i in range(1, ranges)]
    cuts = df.groupBy(*keys).agg(F.percentile_approx(by, parts).alias("_cuts"))
    beyond = F.filter("_cuts", lambda cut: (cut > F.col(by)) if descending else (cut < F.col(by)))
    out = _per_series(df, cuts, keys).withColumn("_range", F.size(beyond)).drop("_cuts")
    counts = out.groupBy(*keys).agg(
        F.array(*[F.count_if(F.col("_range") < i) for i in range(ranges)]).alias("_starts"), F.count(F.lit(1)).alias("_rows"))
    return _per_series(out, counts, keys)


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[Column], by: str, ranges: int, name: str, descending: bool = False) -> DataFrame:
    """Number the rows of each series from 0 in the given order, which must begin with `by`.

    With several ranges, a series is sorted by as many tasks, each going on from the
    count of the rows before its range."""
    if ranges <= 1:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    place = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order)) - 1
    return in_ranges(df, keys, by, ranges, descending).withColumn(name, F.get("_starts", F.col("_range")) + place)


def in_order(df: DataFrame, keys: Sequence[str], name: str, ranges: int = 1) -> DataFrame:
    """df with the place of each row in its series by time, from 0."""
    return numbered(df, keys, [F.col("timestamp")], "timestamp", ranges, name).select(*df.columns, name)


def duration_curve(
    df: DataFrame, keys: Sequence[str], value: str, order_ts: str | None = "timestamp", rank: str = "rank", ranges: int = 1
) -> DataFrame:
    """Sort each series high to low on its own and number it from 0.

    NULL values are left out.  Ties are broken by timestamp so ranks are
    deterministic.  The timestamp is dropped.  `ranges` is the number of tasks
    that share a series.
    """
    order = [F.col(value).desc()]
    if order_ts:
        order.append(F.col(order_ts).asc())
    out = numbered(df.where(F.col(value).isNotNull()), keys, order, value, ranges, rank, descending=True)
    return out.select(*keys, F.col(rank).cast("long").alias(rank), value)


def lag_difference(df: DataFrame, keys: Sequence[str], value: str, steps: int, name: str, ranges: int = 1) -> DataFrame:
    """x[t] - x[t - steps rows] within each series; leading rows are 0.

    With several ranges, a series is split by time, and the rows that a later
    range looks back to are handed to it."""
    if ranges <= 1:
        w = Window.partitionBy(*keys).orderBy("timestamp")
        diff = F.col(value) - F.lag(value, steps).over(w)
        return df.withColumn(name, F.when(F.row_number().over(w) <= steps, F.lit(0.0)).otherwise(diff))
    rows = numbered(df, keys, [F.col("timestamp")], "timestamp", ranges, "_at")
    ahead = F.size(F.filter("_starts", lambda start: start <= F.col("_at") + steps)) - 1  # the range of the row that looks back here
    rows = rows.withColumn("_part", F.explode(F.array_distinct(F.array(F.col("_range"), ahead))))
    back = Window.partitionBy(*keys, "_part").orderBy("_at").rangeBetween(-steps, -steps)
    diff = F.when(F.col("_at") < steps, F.lit(0.0)).otherwise(F.col(value) - F.first(value).over(back))
    return rows.withColumn(name, diff).where(F.col("_part") == F.col("_range")).select(*df.columns, name)


def day_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, F.to_date("timestamp"))


def extremes(df: DataFrame, keys: Sequence[str], wanted: dict[str, tuple[str, bool]], ts: str = "timestamp") -> DataFrame:
    """Several extremes in one aggregation: (keys, metric, value, at).

    `wanted` maps a metric to its column and whether the largest value is meant; `at` is
    the earliest timestamp that has the value.  A metric without any value has no row."""
    found = []
    for metric, (value, largest) in wanted.items():
        v = F.col(value)
        probe = F.struct((-v if largest else v).alias("k"), F.col(ts).alias("at"), v.alias("value"))
        found.append(F.struct(F.lit(metric).alias("metric"), F.min(F.when(v.isNotNull(), probe)).alias("best")))
    out = df.groupBy(*keys).agg(F.array(*found).alias("_found")).select(*keys, F.explode("_found").alias("_f"))
    return out.where(F.col("_f.best").isNotNull()).select(*keys, "_f.metric", F.col("_f.best.value").alias("value"), F.col("_f.best.at").alias("at"))


def quantiles_at(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float], ranges: int = 64) -> DataFrame:
    """Exact quantiles in one plan: (keys, metric, value, at).

    A metric's value is the element at ascending position floor(q (n - 1)), `at` the
    earliest timestamp that has it.  Each series is counted by value ranges first; only
    the ranges that hold a wanted position are sorted."""
    rows = in_ranges(df.where(F.col(value).isNotNull()), keys, value, ranges)
    wanted = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.floor(F.lit(q) * (F.col("_rows") - 1)).alias("position")) for m, q in quantiles.items()])
    end = F.coalesce(F.get("_starts", F.col("_range") + 1), F.col("_rows"))
    start = F.get("_starts", F.col("_range"))
    rows = rows.withColumn("_wanted", F.filter(wanted, lambda w: (w["position"] >= start) & (w["position"] < end))).where(F.size("_wanted") > 0)
    in_range = Window.partitionBy(*keys, "_range")
    rows = rows.withColumn("_at", start + F.row_number().over(in_range.orderBy(value, "timestamp")) - 1)
    earliest = F.min("timestamp").over(Window.partitionBy(*keys, "_range", value))
    rows = rows.withColumn("at", earliest).withColumn("_w", F.explode("_wanted"))
    return rows.where(F.col("_w.position") == F.col("_at")).select(*keys, "_w.metric", F.col(value).alias("value"), "at")


def top_periods(
    df: DataFrame, keys: Sequence[str], value: str, k: int | Column, largest: bool = True
) -> DataFrame:
    """The k highest (or lowest) periods of each series; earlier periods win ties.

    `k` may be a column (e.g. a share of each series' length).  Returns the
    series keys, timestamp and value of the kept rows.
    """
    v = F.col(value)
    w = Window.partitionBy(*keys).orderBy(v.desc() if largest else v.asc(), F.col("timestamp").asc())
    kk = k if isinstance(k, Column) else F.lit(k)
    ranked = df.where(v.isNotNull()).withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= kk).drop("_r")


def unpivot(df: DataFrame, ids: Sequence[str], values: Iterable[str], var: str, val: str) -> DataFrame:
    values = list(values)
    return df.unpivot(list(ids), values, var, val)


def scenario_pairs(df: DataFrame) -> DataFrame:
    """Ordered pairs (ref, model) of different scenarios found in `df`.

    Built from the list of scenario names (one short array), so the pairing
    never touches fact rows; its size is the square of the scenario count.
    """
    names = df.agg(F.collect_set("model").alias("_s"))
    return (
        names.select(F.explode("_s").alias("ref"), "_s")
        .select("ref", F.explode("_s").alias("model"))
        .where(F.col("ref") != F.col("model"))
    )


def ordered_pairs(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For every ordered pair (ref, model) of different scenarios and every key
    of either, `ref_value` and `value` with absent items as 0.

    `df` is a small summary (one row per scenario and key).  Each side joins
    the pair list on its own scenario; one aggregation then lines them up.
    """
    keys = list(keys)
    pairs = scenario_pairs(df)
    v = df.select("model", *keys, F.col(value).alias("_v"))
    as_ref = pairs.join(v.withColumnRenamed("model", "ref"), "ref").select(
        "ref", "model", *keys, F.col("_v").alias("ref_value"), F.lit(0.0).alias("value")
    )
    as_model = pairs.join(v, "model").select(
        "ref", "model", *keys, F.lit(0.0).alias("ref_value"), F.col("_v").alias("value")
    )
    return (
        as_ref.unionByName(as_model)
        .groupBy("ref", "model", *keys)
        .agg(F.coalesce(F.sum("ref_value"), F.lit(0.0)).alias("ref_value"),
             F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    )
