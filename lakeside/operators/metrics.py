"""Cluster telemetry: de-duplicated points, gaps, idle detection and scaling rules.

The raw feed may repeat a point (a later copy whose value may be null), skip slots, or
deliver points hours late.  A point is identified by (cluster, metric, slot time); its
value is the earliest-received non-null value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SERIES = ["cluster_id", "metric"]


def dedup_points(metrics: DataFrame) -> DataFrame:
    """One row per (cluster, metric, ts): the earliest-received row with a value, else
    the earliest row (value null).  Copies received at the same instant are ordered by
    value, so the choice is deterministic."""
    best = metrics.groupBy("cluster_id", "metric", "ts").agg(
        F.min_by(F.struct("value", "received_at"),
                 F.struct(F.col("value").isNull(), "received_at", "value")).alias("_p"))
    return best.select("cluster_id", "metric", "ts", F.col("_p.value").alias("value"),
                       F.col("_p.received_at").alias("received_at"))


def gap_slots(metrics: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Slots missing from each series between its first and last point: slot times on
    ``step_minutes`` steps with no row holding a non-null value."""
    bounds = metrics.groupBy(*SERIES).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    slots = bounds.select(*SERIES, F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step_minutes} MINUTES")))
                          .alias("ts"))
    present = metrics.where(F.col("value").isNotNull()).select(*SERIES, "ts").distinct()
    return slots.join(present, SERIES + ["ts"], "left_anti").select(*SERIES, "ts")


def idle_entities(entities: DataFrame, metrics: DataFrame, as_of: dt.datetime, idle_minutes: int = 30,
                  lookback_days: int = 30, honor_protection: bool = True, metric: str = "AppsRunning",
                  step_minutes: int = 5) -> DataFrame:
    """Waiting, recently created (and, when honoured, unprotected) clusters whose last
    ``idle_minutes`` of ``metric`` points are complete and all zero.

    Window ``[as_of - idle, as_of)``: a repeated slot counts once, an all-null slot is a
    gap, and any gap means *not* idle.  Returns rows; nothing is acted on."""
    as_of_c = F.lit(as_of).cast("timestamp")
    lo = F.lit(as_of - dt.timedelta(minutes=idle_minutes)).cast("timestamp")
    created_lo = F.lit(as_of - dt.timedelta(days=lookback_days)).cast("timestamp")
    cand = entities.where((F.col("state") == "WAITING") & (F.col("created_at") >= created_lo)
                          & (F.col("created_at") < as_of_c))
    if honor_protection:
        cand = cand.where(~F.coalesce(F.col("termination_protected"), F.lit(False)))
    pts = metrics.where((F.col("metric") == metric) & (F.col("ts") >= lo) & (F.col("ts") < as_of_c))
    slots = dedup_points(pts).where(F.col("value").isNotNull())
    per = slots.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_s"))
    need = idle_minutes // step_minutes
    idle = per.where((F.col("_n") == need) & (F.col("_s") == 0)).select("cluster_id")
    return cand.join(idle, "cluster_id", "left_semi").select(
        "cluster_id", "cluster_name", "created_at", "termination_protected")


def first_idle(entities: DataFrame, metrics: DataFrame, as_of: dt.datetime, metric: str = "AppsRunning",
               slots: int = 3, step_seconds: int = 300, max_age_days: int = 31) -> DataFrame:
    """``idle_at`` and ``saved_seconds`` of each unprotected cluster that was once idle for ``slots``
    slots in a row, at most ``max_age_days`` after its creation.

    A slot is idle if it has values and all are zero.  A cluster without an end runs until ``as_of``."""
    end = F.coalesce("ended_at", F.timestamp_seconds(F.lit(int(as_of.timestamp()))))
    running = entities.where(~F.coalesce("termination_protected", F.lit(False))).select("cluster_id", "created_at", end.alias("end"))
    points = metrics.where(F.col("metric") == metric).groupBy("cluster_id", "ts").agg(F.max(F.abs("value")).alias("most"))
    age = F.unix_micros("ts") - F.unix_micros("created_at")
    idle = points.where("most = 0").join(running, "cluster_id").where(
        (age > 0) & (age <= max_age_days * 86_400_000_000) & (F.col("ts") <= F.col("end")))
    # an idle slot vouches for itself and for the slots one step later, two steps later and so on
    step = step_seconds * 1_000_000
    vouched = idle.select("cluster_id", "end", F.unix_micros("ts").alias("at"), F.explode(F.sequence(F.lit(0), F.lit((slots - 1) * step), F.lit(step))).alias("later"))
    whole = (vouched.groupBy("cluster_id", "end", F.timestamp_micros(F.col("at") + F.col("later")).alias("ts"))
             .agg(F.count("*").alias("n"), F.min("later").alias("own")).where((F.col("n") == slots) & (F.col("own") == 0)))
    first = whole.groupBy("cluster_id", "end").agg(F.min("ts").alias("idle_at"))
    saved = F.floor((F.unix_micros("end") - F.unix_micros("idle_at")) / 1_000_000).cast("long")
    return first.select("cluster_id", "idle_at", saved.alias("saved_seconds"))


# Scaling rules: metric, comparison, limit, rule name, adjustment in instances.
SCALING_RULES = [
    ("HDFSUtilization", ">", 80.0, "storage_high", 1),
    ("YARNMemoryAvailablePercentage", "<", 20.0, "memory_low", 1),
    ("YARNMemoryAvailablePercentage", ">", 75.0, "memory_high", -1),
]


def window_averages(metrics: DataFrame, seconds: int = 300) -> DataFrame:
    """Mean value per series and tumbling window (aligned to the epoch), each slot
    counted once with its earliest-received non-null value (batch).  Windows without a
    value give no row.  Slots are de-duplicated by their own key first, then averaged
    per window with partial aggregation."""
    pts = dedup_points(metrics.where(F.col("value").isNotNull()))
    agg = pts.groupBy(*SERIES, F.window("ts", f"{seconds} seconds").alias("w")).agg(F.avg("value").alias("avg_value"))
    return agg.select(*SERIES, F.col("w.start").alias("window_start"), "avg_value")


def _rules_frame(spark: SparkSession, rules) -> DataFrame:
    return spark.createDataFrame(rules, "metric string, comparison string, threshold double, rule string, adjustment int")


def threshold_breaches(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Window averages that cross a rule's limit (strictly), with the rule's adjustment.

    The rules table is a handful of rows, broadcast to the averages."""
    j = averages.join(F.broadcast(rules), "metric")
    fired: Column = (((F.col("comparison") == ">") & (F.col("avg_value") > F.col("threshold")))
                     | ((F.col("comparison") == "<") & (F.col("avg_value") < F.col("threshold"))))
    return j.where(fired).select("cluster_id", "window_start", "metric", "avg_value", "rule", "adjustment")


# Instance groups: the metric whose rules they follow, and their instances at the start, at least and at most.
INSTANCE_GROUPS = [("core", "HDFSUtilization", 2, 1, 10), ("task", "YARNMemoryAvailablePercentage", 0, 0, 10)]


def replay_scaling(averages: DataFrame, breaches: DataFrame, groups: DataFrame) -> DataFrame:
    """How the instance groups of each cluster would have grown: one row per cluster and group.

    ``groups`` has ``instance_group``, ``metric``, ``start``, ``least`` and ``most``; it is a handful of rows.  In order of time, each of
    the ``breaches`` changes its group by its adjustment, unless that would leave the limits; then it counts as
    ``blocked``.  A group without breaches keeps its size.  The breaches of one cluster and group, two numbers for
    each window, are gone through as one array."""
    groups = F.broadcast(groups)
    fired = breaches.groupBy("cluster_id", "metric").agg(F.array_sort(F.collect_list(F.struct("window_start", "adjustment"))).alias("steps"))
    every = averages.select("cluster_id", "metric").distinct().join(groups, "metric").join(fired, ["cluster_id", "metric"], "left")
    names = ("outs", "ins", "blocked", "peak", "size")

    def step(now: Column, change: Column) -> Column:
        by = change["adjustment"]
        size = now["size"] + by
        fits = size.between(now["least"], now["most"])
        new = [now["outs"] + (fits & (by > 0)).cast("long"), now["ins"] + (fits & (by < 0)).cast("long"), now["blocked"] + (~fits).cast("long"),
               F.when(fits, F.greatest(now["peak"], size)).otherwise(now["peak"]), F.when(fits, size).otherwise(now["size"])]
        return F.struct(*[c.alias(n) for n, c in zip(names, new)], now["least"].alias("least"), now["most"].alias("most"))

    zero = F.lit(0).cast("long")
    begin = F.struct(zero.alias("outs"), zero.alias("ins"), zero.alias("blocked"), F.col("start").alias("peak"), F.col("start").alias("size"), "least", "most")
    end = F.coalesce(F.aggregate("steps", begin, step), begin)
    return every.withColumn("end", end).select("cluster_id", "instance_group", F.col("end.outs").alias("scale_outs"), F.col("end.ins").alias("scale_ins"),
                                               "end.blocked", F.col("end.peak").alias("peak_size"), F.col("end.size").alias("final_size"))
