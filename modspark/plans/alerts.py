"""Alert rules over the marts and chat decisions, at one instant or per minute.

``evaluate_alerts`` states the five rules at one instant. ``alert_episodes``
evaluates them for every minute of a period at once: each minute is joined
only to the mart hours and tasks its look-back can see (an equi-join on the
hour), so the work grows with the period and the data, not with their product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators import marts as M
from modspark.operators.reputation import ts_lit
from modspark.plans import marts as MJ
from modspark.plans.common import AS_OF, side_by_side
from modspark.sources.tables import read_table

HOLD = {r[0]: r[3] for r in policy.ALERT_RULES}


def _state(rule: str, value: Column) -> Column:
    _, threshold, op, _ = next(r for r in policy.ALERT_RULES if r[0] == rule)
    firing = value > threshold if op == ">" else value < threshold
    return F.when(value.isNull(), "NoData").when(firing, "Alerting").otherwise("OK")


def evaluate_alerts(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """State and value of each alert rule at ``as_of``."""
    t = ts_lit(as_of)
    h = MJ.hourly(spark, base)
    s = MJ.sla_mart(spark, base, as_of)
    within = lambda c, span: (F.col(c) >= t - F.expr(f"INTERVAL {span}")) & (F.col(c) <= t)
    a = h.where(within("metric_hour", "5 MINUTES")).agg(F.avg("avg_processing_time_ms").alias("high_latency"))
    b = s.where(within("metric_hour", "1 HOUR")).agg(F.avg("compliance_pct").alias("low_sla"))
    c = h.where(F.col("metric_hour") <= t).agg(F.max_by("rejection_rate_pct", "metric_hour").alias("high_rejection"))
    d = s.where(within("metric_hour", "5 MINUTES")).agg(F.sum("pending_tasks").cast("double").alias("queue_backlog"))
    e = read_table(spark, base, "chat_decisions").where(within("created_at", "1 MINUTE")).agg(
        F.avg("processing_time_ms").alias("chat_latency"))
    row = side_by_side(a, b, c, d, e)
    rules = [r[0] for r in policy.ALERT_RULES]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("double").alias("value"),
                 _state(r, F.col(r).cast("double")).alias("state")) for r in rules])).alias("x")).select("x.*")


def minute_states(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """(rule, minute, value, state) for every whole minute in [start, end]
    (default: the day before the default evaluation instant)."""
    end = end or AS_OF
    start = start or (end - dt.timedelta(hours=24))
    t0, t1 = ts_lit(start), ts_lit(end)
    n = int((end - start).total_seconds() // 60) + 1
    minutes = spark.range(n).select(F.timestamp_add("MINUTE", F.col("id").cast("int"), t0).alias("m")) \
                   .where(F.col("m") <= t1)
    mh = F.date_trunc("hour", "m")
    on_hour = F.col("m") == mh
    # Hours a minute's look-back can see: its own hour, and the previous one
    # when the minute is exactly on the hour (1-hour look-back).
    seen_hours = minutes.select("m", F.explode(F.when(on_hour, F.array(mh, mh - F.expr("INTERVAL 1 HOUR")))
                                               .otherwise(F.array(mh))).alias("h"))

    hourly = MJ.hourly(spark, base)
    lat = (seen_hours.join(hourly.select(F.col("metric_hour").alias("h"), "avg_processing_time_ms"), "h")
           .where(F.col("h") >= F.col("m") - F.expr("INTERVAL 5 MINUTES"))
           .groupBy("m").agg(F.avg("avg_processing_time_ms").alias("value")))

    marks = (minutes.select(F.col("m").alias("ts"), F.lit(None).cast("double").alias("v"), F.lit(1).alias("k"))
             .unionByName(hourly.select(F.col("metric_hour").alias("ts"),
                                        F.col("rejection_rate_pct").cast("double").alias("v"), F.lit(0).alias("k"))))
    w = Window.orderBy("ts", "k").rowsBetween(Window.unboundedPreceding, 0)
    rej = (marks.withColumn("value", F.last("v", ignorenulls=True).over(w))
                .where(F.col("k") == 1).select(F.col("ts").alias("m"), "value"))

    raw = (read_table(spark, base, "review_tasks").join(
        read_table(spark, base, "review_verdicts").select("task_id").withColumnRenamed("task_id", "id"), "id", "left")
        .select("priority", "sla_deadline", "completed_at", "is_completed",
                F.date_trunc("hour", "created_at").alias("h")))
    per_minute = seen_hours.join(raw, "h")
    met = F.col("completed_at").isNotNull() & (F.col("completed_at") <= F.col("sla_deadline"))
    breached = ((F.col("completed_at").isNotNull() & (F.col("completed_at") > F.col("sla_deadline")))
                | (F.col("completed_at").isNull() & (F.col("m") > F.col("sla_deadline"))))
    sla_rows = per_minute.groupBy("m", "h", "priority").agg(
        F.count_if(met).alias("met"), F.count_if(breached).alias("br"),
        F.count_if(~F.col("is_completed")).alias("pending"))
    judged = F.col("met") + F.col("br")
    sla_rows = sla_rows.withColumn("compliance", F.when(judged == 0, F.lit(100.0)).otherwise(
        M.round_half_up_ratio(F.col("met") * F.lit(100), judged, 2)))
    low_sla = sla_rows.groupBy("m").agg(F.avg("compliance").alias("value"))
    backlog = (sla_rows.where(F.col("h") >= F.col("m") - F.expr("INTERVAL 5 MINUTES"))
               .groupBy("m").agg(F.sum("pending").cast("double").alias("value")))

    chat = read_table(spark, base, "chat_decisions").select("created_at", "processing_time_ms")
    per_min = chat.groupBy(F.date_trunc("minute", "created_at").alias("b")).agg(
        F.sum("processing_time_ms").alias("s"), F.count("processing_time_ms").alias("c"))
    exact = (chat.where(F.col("created_at") == F.date_trunc("minute", "created_at"))
                 .groupBy(F.col("created_at").alias("m"))
                 .agg(F.sum("processing_time_ms").alias("s2"), F.count("processing_time_ms").alias("c2")))
    cl = (minutes.withColumn("b", F.col("m") - F.expr("INTERVAL 1 MINUTE"))
                 .join(per_min, "b", "left").join(exact, "m", "left")
                 .select("m", F.try_divide((F.coalesce("s", F.lit(0)) + F.coalesce("s2", F.lit(0))).cast("double"),
                                           F.coalesce("c", F.lit(0)) + F.coalesce("c2", F.lit(0))).alias("value")))

    parts = {"high_latency": lat, "low_sla": low_sla, "high_rejection": rej, "queue_backlog": backlog,
             "chat_latency": cl}
    out = None
    for rule, df in parts.items():
        full = minutes.join(df, "m", "left").select(
            F.lit(rule).alias("rule"), F.col("m").alias("minute"), F.col("value").cast("double").alias("value"),
            _state(rule, F.col("value").cast("double")).alias("state"))
        out = full if out is None else out.unionByName(full)
    return out


def alert_episodes(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Firing episodes of each rule over [start, end] (default: the day before the
    default evaluation instant)."""
    end = end or AS_OF
    start = start or (end - dt.timedelta(hours=24))
    st = minute_states(spark, base, start, end).where(F.col("state") == "Alerting")
    w = Window.partitionBy("rule").orderBy("minute")
    idx = (F.unix_micros("minute") / F.lit(60 * 1_000_000)).cast("long")
    runs = (st.withColumn("_i", idx)
              .withColumn("_g", F.col("_i") - F.row_number().over(w))
              .groupBy("rule", "_g").agg(F.min("minute").alias("run_start"), F.max("minute").alias("run_end"),
                                         F.count(F.lit(1)).alias("_len")))
    hold = F.element_at(F.create_map(*[x for k, v in HOLD.items() for x in (F.lit(k), F.lit(v))]), F.col("rule"))
    t1 = ts_lit(end)
    return (runs.where(F.col("_len") > hold)
                .select("rule", "run_start",
                        F.timestamp_add("MINUTE", hold, F.col("run_start")).alias("fires_at"),
                        F.when(F.col("run_end") >= t1, F.lit(None).cast("timestamp"))
                         .otherwise(F.col("run_end") + F.expr("INTERVAL 1 MINUTE")).alias("resolved_at")))
