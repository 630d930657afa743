"""Dashboard, API, evaluation, data-quality and alert reports.

Each report is a filter plus a conditional aggregate over a table or a mart;
one-row reports are global aggregates whose single-row inputs are combined
with a cross join of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modspark import policy
from modspark.operators import marts as M
from modspark.operators.reputation import ts_lit
from modspark.plans import marts as MJ
from modspark.plans.common import AS_OF, latest, side_by_side
from modspark.sources.tables import content_events, read_table


def _chat(spark, base):
    return read_table(spark, base, "chat_decisions")


def _chat_as_of(spark, base, as_of):
    """Chat panels are evaluated at the newest stored chat decision unless told otherwise."""
    return as_of if as_of is not None else latest(_chat(spark, base), "created_at")


def _between(col: str, start: Column, end: Column) -> Column:
    return (F.col(col) >= start) & (F.col(col) <= end)


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.lit(100.0) * num / den)


# --- chat panels -------------------------------------------------------------

def chat_kpi_summary(spark: SparkSession, base: str, as_of=None, hours: int = 24) -> DataFrame:
    """One-row chat summary over the last ``hours`` plus the open review backlog."""
    hours = max(1, min(168, hours))
    t = ts_lit(_chat_as_of(spark, base, as_of))
    d = _chat(spark, base).where(_between("created_at", t - F.expr(f"INTERVAL {hours} HOURS"), t))
    total = F.count(F.lit(1))
    a = d.agg(total.alias("total"),
              F.count_if(F.col("decision") == "approved").alias("approved"),
              F.count_if(F.col("decision") == "rejected").alias("rejected"),
              F.avg("processing_time_ms").alias("_lat"))
    a = a.select(
        "total", "approved", "rejected",
        F.when(F.col("total") > 0, F.col("approved") / F.col("total")).otherwise(0.0).alias("approval_rate"),
        F.when(F.col("total") > 0, F.col("rejected") / F.col("total")).otherwise(0.0).alias("rejection_rate"),
        F.col("_lat").cast("long").alias("avg_latency_ms"),
        (F.col("total") / F.lit(float(hours * 3600))).alias("throughput_per_s"))
    open_tasks = read_table(spark, base, "review_tasks").agg(
        F.count_if(F.col("is_completed") == F.lit(False)).alias("open_tasks"))
    return side_by_side(a, open_tasks)


def chat_hourly_series(spark: SparkSession, base: str, as_of=None, hours: int = 24) -> DataFrame:
    """Per UTC hour: chat decisions, approvals, rejections and mean latency."""
    t = ts_lit(_chat_as_of(spark, base, as_of))
    d = _chat(spark, base).where(_between("created_at", t - F.expr(f"INTERVAL {hours} HOURS"), t))
    return d.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("decision") == "approved").alias("approved"),
        F.count_if(F.col("decision") == "rejected").alias("rejected"),
        F.avg("processing_time_ms").alias("avg_latency_ms"))


def chat_live_kpis(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Messages in the last minute; latency, block rate and flags over five."""
    t = ts_lit(_chat_as_of(spark, base, as_of))
    d = _chat(spark, base).where(_between("created_at", t - F.expr("INTERVAL 5 MINUTES"), t))
    n = F.count(F.lit(1))
    return d.agg(
        F.count_if(F.col("created_at") >= t - F.expr("INTERVAL 1 MINUTE")).alias("messages_1m"),
        F.avg("processing_time_ms").alias("avg_latency_ms"),
        _pct(F.count_if(F.col("decision") == "rejected"), n).alias("block_pct"),
        F.count_if(F.col("is_rate_limited")).alias("rate_limited"),
        F.count_if(F.col("is_burst_detected")).alias("bursts"),
        F.count_distinct("channel_id").alias("channels"))


def chat_minute_series(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Per-minute chat decisions over the last hour with latency and flags."""
    t = ts_lit(_chat_as_of(spark, base, as_of))
    d = _chat(spark, base).where(_between("created_at", t - F.expr("INTERVAL 1 HOUR"), t))
    has = lambda v: F.count_if(F.coalesce(F.array_contains("violations", v), F.lit(False)))
    return d.groupBy(F.date_trunc("minute", "created_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("decision") == "approved").alias("approved"),
        F.count_if(F.col("decision") == "rejected").alias("blocked"),
        F.avg("processing_time_ms").alias("avg_latency_ms"),
        F.percentile("processing_time_ms", F.lit(0.99)).alias("p99_latency_ms"),
        has("spam").alias("spam"), has("harassment").alias("harassment"),
        F.count_if(F.col("is_repeat_message")).alias("repeats"),
        F.count_if(F.col("is_rate_limited")).alias("rate_limited"))


def channel_minute_activity(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Chat decisions per minute and channel over the last hour."""
    t = ts_lit(_chat_as_of(spark, base, as_of))
    d = _chat(spark, base).where(_between("created_at", t - F.expr("INTERVAL 1 HOUR"), t))
    return d.groupBy(F.date_trunc("minute", "created_at").alias("minute"), "channel_id").agg(
        F.count(F.lit(1)).alias("messages"))


def _recent(spark: SparkSession, base: str, limit: int) -> DataFrame:
    limit = max(1, min(500, limit))
    top = (_chat(spark, base).orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(limit))
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "message_id", "decision",
                      "processing_time_ms", "created_at", "is_burst_detected")


def recent_chat_decisions(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` chat decisions (top-k, ranked newest first)."""
    return _recent(spark, base, limit).drop("is_burst_detected")


def recent_chat_stats(spark: SparkSession, base: str, as_of=None, limit: int = 100) -> DataFrame:
    """Rate in the last 10 s, latency, blocked and bursts over the newest decisions."""
    t = ts_lit(_chat_as_of(spark, base, as_of))
    r = _recent(spark, base, limit)
    return r.agg(
        (F.count_if(_between("created_at", t - F.expr("INTERVAL 10 SECONDS"), t)) / F.lit(10.0))
        .alias("per_second"),
        F.avg("processing_time_ms").alias("avg_latency_ms"),
        F.count_if(F.col("decision") == "rejected").alias("blocked"),
        F.count_if(F.col("is_burst_detected")).alias("bursts"))


# --- run summaries and operational metrics ------------------------------------

def _long(df: DataFrame, flow: str, metric: str, label: Column, value: Column) -> DataFrame:
    return df.select(F.lit(flow).alias("flow"), F.lit(metric).alias("metric"),
                     label.alias("label"), value.cast("double").alias("value"))


def flow_summary(spark: SparkSession, base: str) -> DataFrame:
    """Long-form run summary of the content and chat flows."""
    from modspark.plans.chat import late_arrivals
    r = read_table(spark, base, "mod_results")
    outcome = (F.when(F.col("decision").isin("approved", "rejected"), F.col("decision"))
                .otherwise(F.lit("escalated")))
    parts = [
        _long(r.groupBy(outcome.alias("l")).count(), "content", "outcome", F.col("l"), F.col("count")),
        _long(r.groupBy(F.col("tier_processed").alias("l")).count(), "content", "tier", F.col("l"), F.col("count")),
        _long(r.select(F.explode("violations").alias("l")).groupBy("l").count(), "content", "violation",
              F.col("l"), F.col("count")),
    ]
    g = r.agg(F.avg("processing_time_ms").alias("lat"), F.count(F.lit(1)).alias("n"),
              F.count_if(F.col("decision") == "approved").alias("a"),
              ((F.unix_micros(F.max("created_at")) - F.unix_micros(F.min("created_at"))) / F.lit(1e6)).alias("span"))
    parts += [
        _long(g, "content", "avg_latency_ms", F.lit(""), F.col("lat")),
        _long(g, "content", "throughput", F.lit(""), F.col("n") / F.greatest(F.lit(1.0), F.col("span"))),
        _long(g, "content", "approval_rate", F.lit(""), F.col("a") / F.greatest(F.lit(1), F.col("n"))),
    ]
    c = _chat(spark, base).agg(F.count(F.lit(1)).alias("n"),
                               F.count_if(F.col("decision") == "rejected").alias("rej"),
                               F.avg("processing_time_ms").alias("lat"),
                               F.count_if(F.col("is_rate_limited")).alias("rl"))
    late = late_arrivals(spark, base).agg(F.count_if(F.col("is_late")).alias("late"))
    parts += [
        _long(c, "chat", "total", F.lit(""), F.col("n")),
        _long(c, "chat", "block_rate", F.lit(""), F.col("rej") / F.greatest(F.lit(1), F.col("n"))),
        _long(c, "chat", "avg_latency_ms", F.lit(""), F.col("lat")),
        _long(c, "chat", "rate_limited", F.lit(""), F.col("rl")),
        _long(late, "chat", "late", F.lit(""), F.col("late")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _metric(df: DataFrame, metric: str, labels: Column, value: Column) -> DataFrame:
    return df.select(F.lit(metric).alias("metric"), labels.alias("labels"), value.cast("double").alias("value"))


def _kv(key: str, col: str) -> Column:
    return F.concat(F.lit(f"{key}="), F.coalesce(F.col(col).cast("string"), F.lit("")))


def operational_metrics(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Counters and gauges as (metric, labels, value) rows."""
    t = ts_lit(as_of)
    content = content_events(spark, base, ["user_id", "content_type", "created_at"])
    r = read_table(spark, base, "mod_results")
    processed = (r.select("content_id", "decision").join(content.select("content_id", "content_type"), "content_id")
                  .groupBy("decision", "content_type").count())
    tasks = read_table(spark, base, "review_tasks")
    staged = MJ._staged_tasks(spark, base, as_of).select("priority", "met_sla")
    sla = staged.groupBy("priority").agg(F.count_if(F.col("met_sla") == F.lit(True)).alias("m"),
                                         F.count_if(F.col("met_sla") == F.lit(False)).alias("b"))
    parts = [
        _metric(processed, "content_processed",
                F.concat_ws(",", _kv("decision", "decision"), _kv("content_type", "content_type")), F.col("count")),
        _metric(read_table(spark, base, "model_scores").agg(F.count(F.lit(1)).alias("n")),
                "ml_inferences", F.lit("model=text"), F.col("n")),
        _metric(r.select(F.explode("violations").alias("v")).groupBy("v").count(),
                "violations", _kv("violation_type", "v"), F.col("count")),
        _metric(_chat(spark, base).groupBy("decision").count(), "chat_messages", _kv("decision", "decision"),
                F.col("count")),
        _metric(tasks.where(F.col("is_completed") == F.lit(False)).groupBy("priority").count(),
                "queue_depth", _kv("priority", "priority"), F.col("count")),
        _metric(sla, "sla_compliance", _kv("priority", "priority"),
                F.when(F.col("m") + F.col("b") == 0, F.lit(100.0))
                 .otherwise(F.lit(100.0) * F.col("m") / (F.col("m") + F.col("b")))),
        _metric(content.where(_between("created_at", t - F.expr("INTERVAL 1 HOUR"), t))
                       .agg(F.count_distinct("user_id").alias("n")), "active_users", F.lit(""), F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Histogram bucket bounds in seconds, as exported.
LATENCY_BOUNDS = (("0.005", 0.005), ("0.01", 0.01), ("0.025", 0.025), ("0.05", 0.05), ("0.075", 0.075),
                  ("0.1", 0.1), ("0.25", 0.25), ("0.5", 0.5), ("0.75", 0.75), ("1", 1.0), ("2.5", 2.5),
                  ("5", 5.0), ("7.5", 7.5), ("10", 10.0))


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative latency buckets per processing tier, with sum and count."""
    r = read_table(spark, base, "mod_results").where(F.col("processing_time_ms").isNotNull())
    sec = F.col("processing_time_ms").cast("double") / F.lit(1000.0)
    aggs = [F.count_if(sec <= F.lit(b)).cast("double").alias(f"b{i}") for i, (_, b) in enumerate(LATENCY_BOUNDS)]
    g = r.groupBy(F.col("tier_processed").alias("tier")).agg(
        *aggs, F.count(F.lit(1)).cast("double").alias("inf"), F.sum(sec).alias("sum"),
        F.count(F.lit(1)).cast("double").alias("count"))
    cols = [f"b{i}" for i in range(len(LATENCY_BOUNDS))] + ["inf", "sum", "count"]
    names = [n for n, _ in LATENCY_BOUNDS] + ["+Inf", "sum", "count"]
    rows = F.array(*[F.struct(F.lit(n).alias("le"), F.col(c).cast("double").alias("value"))
                     for c, n in zip(cols, names)])
    return g.select("tier", F.explode(rows).alias("r")).select("tier", "r.le", "r.value")


# --- model evaluation ----------------------------------------------------------

def _scored_last_day(spark, base, as_of):
    t = ts_lit(as_of)
    r = (read_table(spark, base, "mod_results")
         .where(_between("created_at", t - F.expr("INTERVAL 24 HOURS"), t))
         .select(F.col("id").alias("moderation_result_id"), "decision", "processing_time_ms",
                 F.col("combined_risk_score").cast("double").alias("risk")))
    s = read_table(spark, base, "model_scores").select(
        "moderation_result_id", F.col("toxicity").cast("double").alias("toxicity"),
        F.col("hate_speech").cast("double").alias("hate_speech"),
        F.col("spam_probability").cast("double").alias("spam_probability"), "created_at")
    return s.join(r, "moderation_result_id"), r


def _accuracy(df: DataFrame, model: str, col: str, t: float) -> DataFrame:
    correct = (((F.col(col) > t) & (F.col("decision") == "rejected"))
               | ((F.col(col) <= t) & (F.col("decision") == "approved")))
    n = F.count(F.lit(1))
    return df.agg(n.alias("rows"), _pct(F.count_if(F.coalesce(correct, F.lit(False))), n).alias("accuracy_pct")) \
             .select(F.lit(model).alias("model"), "rows", "accuracy_pct")


def model_accuracy(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Agreement of each model score with the final decision over the last day."""
    scored, results = _scored_last_day(spark, base, as_of)
    img = (read_table(spark, base, "image_scans")
           .select("moderation_result_id", F.col("explicit_nudity").cast("double").alias("explicit_nudity"))
           .join(results, "moderation_result_id"))
    out = _accuracy(scored, "toxicity", "toxicity", 0.7)
    out = out.unionByName(_accuracy(scored, "hate_speech", "hate_speech", 0.7))
    out = out.unionByName(_accuracy(img, "image", "explicit_nudity", 0.7))
    return out.unionByName(_accuracy(scored, "spam_probability", "spam_probability", 0.8))


def model_error_rates(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """False-negative and false-positive rates of the toxicity score."""
    scored, _ = _scored_last_day(spark, base, as_of)
    n = F.count(F.lit(1))
    return scored.agg(
        n.alias("rows"),
        _pct(F.count_if((F.col("toxicity") <= 0.7) & (F.col("decision") == "rejected")), n).alias("false_negative_pct"),
        _pct(F.count_if((F.col("toxicity") > 0.7) & (F.col("decision") == "approved")), n).alias("false_positive_pct"))


def _bucket(col: str) -> Column:
    c = F.col(col)
    return (F.when((c >= 0) & (c < 0.2), "0.0-0.2").when((c >= 0.2) & (c < 0.4), "0.2-0.4")
             .when((c >= 0.4) & (c < 0.6), "0.4-0.6").when((c >= 0.6) & (c < 0.8), "0.6-0.8")
             .otherwise("0.8-1.0"))


def score_distribution(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Rows per score bucket for toxicity, spam and combined risk over the last day."""
    scored, _ = _scored_last_day(spark, base, as_of)
    long = scored.select(F.explode(F.array(
        F.struct(F.lit("toxicity").alias("score"), _bucket("toxicity").alias("bucket")),
        F.struct(F.lit("spam").alias("score"), _bucket("spam_probability").alias("bucket")),
        F.struct(F.lit("risk").alias("score"), _bucket("risk").alias("bucket")))).alias("s"))
    return long.groupBy("s.score", "s.bucket").agg(F.count(F.lit(1)).alias("rows"))


def inference_series(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hourly inference volume, high-score counts and mean processing time."""
    scored, _ = _scored_last_day(spark, base, as_of)
    return scored.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("toxicity") > 0.7).alias("toxic"),
        F.count_if(F.col("spam_probability") > 0.8).alias("spam"),
        F.avg("processing_time_ms").alias("avg_time_ms"))


def human_review_rates(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Share of recent results decided by humans, and of those escalated for uncertainty."""
    t = ts_lit(as_of)
    r = read_table(spark, base, "mod_results").where(_between("created_at", t - F.expr("INTERVAL 24 HOURS"), t))
    uncertain = (read_table(spark, base, "review_tasks")
                 .where(F.col("escalation_reason").contains("uncertain"))
                 .select("content_id").distinct().withColumn("_u", F.lit(True)))
    j = r.join(uncertain, "content_id", "left")
    human = F.col("decision_source") == "tier3_human"
    n_h = F.count_if(human)
    return j.agg(F.count(F.lit(1)).alias("results"),
                 _pct(n_h, F.count(F.lit(1))).alias("human_pct"),
                 _pct(F.count_if(human & F.coalesce(F.col("_u"), F.lit(False))), n_h).alias("uncertain_pct"))


# --- queues and top-k ----------------------------------------------------------

def review_queue_top(spark: SparkSession, base: str, priority: str | None = None, limit: int = 50) -> DataFrame:
    """Open tasks by priority then age, optionally one priority, ranked."""
    limit = max(1, min(200, limit))
    tasks = read_table(spark, base, "review_tasks").where(F.col("is_completed") == F.lit(False))
    named = {v: k for k, v in policy.PRIORITY_NAMES.items()}
    if priority is not None and priority.lower() in named:
        tasks = tasks.where(F.col("priority") == named[priority.lower()])
    order = [F.col("priority").desc(), F.col("created_at").asc(), F.col("id").asc()]
    top = tasks.orderBy(*order).limit(limit)
    p = F.col("priority")
    label = F.when(p >= 5, "critical").when(p == 4, "high").when(p == 3, "medium").otherwise("low")
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("id").alias("task_id"), "priority", "created_at",
                      F.coalesce(F.lit(1.0) - F.col("ml_confidence").cast("double"), F.lit(0.5)).alias("display_risk"),
                      label.alias("severity_label"))


# --- data quality ---------------------------------------------------------------

def _unique(df: DataFrame, table: str, col: str) -> DataFrame:
    dup = (df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
             .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failing")))
    return dup.select(F.lit(f"unique:{table}.{col}").alias("test"), "failing")


def _not_null(df: DataFrame, table: str, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).cast("long").alias("failing")) \
             .select(F.lit(f"not_null:{table}.{col}").alias("test"), "failing")


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Failing rows of the uniqueness, not-null and relationship tests."""
    t = {n: read_table(spark, base, n) for n in ("accounts", "posts", "mod_results", "review_tasks")}
    tests = [_unique(t["accounts"], "accounts", "id"), _unique(t["accounts"], "accounts", "username"),
             _unique(t["posts"], "posts", "content_id"), _unique(t["mod_results"], "mod_results", "id"),
             _unique(t["review_tasks"], "review_tasks", "id"),
             _not_null(t["accounts"], "accounts", "id"), _not_null(t["accounts"], "accounts", "username"),
             _not_null(t["posts"], "posts", "content_id"), _not_null(t["posts"], "posts", "user_id"),
             _not_null(t["mod_results"], "mod_results", "id"),
             _not_null(t["mod_results"], "mod_results", "content_id"),
             _not_null(t["review_tasks"], "review_tasks", "id")]
    orphans = (t["posts"].where(F.col("user_id").isNotNull())
               .join(t["accounts"].select(F.col("id").alias("user_id")), "user_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("failing"))
               .select(F.lit("relationship:posts.user_id").alias("test"), "failing"))
    out = tests[0]
    for x in tests[1:] + [orphans]:
        out = out.unionByName(x)
    return out.withColumn("passed", F.col("failing") == 0)


def _failing(df: DataFrame, table: str, id_col: str, check: str, cond: Column) -> DataFrame:
    return df.where(F.coalesce(cond, F.lit(False))).select(
        F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("row_id"), F.lit(check).alias("check"))


def check_domains(spark: SparkSession, base: str) -> DataFrame:
    """Rows with out-of-range scores or unknown enumerated values."""
    ms = read_table(spark, base, "model_scores")
    mr = read_table(spark, base, "mod_results")
    posts = read_table(spark, base, "posts")
    acc = read_table(spark, base, "accounts")
    unit = lambda c: (F.col(c) < 0) | (F.col(c) > 1)
    parts = [_failing(ms, "model_scores", "id", f"{c}:range", unit(c))
             for c in ("toxicity", "spam_probability", "hate_speech", "harassment", "violence",
                       "adult_content", "confidence")]
    parts.append(_failing(ms, "model_scores", "id", "sentiment:range",
                          (F.col("sentiment") < -1) | (F.col("sentiment") > 1)))
    parts.append(_failing(mr, "mod_results", "id", "decision:enum",
                          ~F.coalesce(F.col("decision").isin(*policy.DECISIONS), F.lit(False))))
    parts.append(_failing(mr, "mod_results", "id", "severity:range", (F.col("severity") < 0) | (F.col("severity") > 4)))
    parts.append(_failing(mr, "mod_results", "id", "combined_risk_score:range", unit("combined_risk_score")))
    parts.append(_failing(posts, "posts", "content_id", "content_type:enum",
                          ~F.coalesce(F.col("content_type").isin(*policy.CONTENT_TYPES), F.lit(False))))
    parts.append(_failing(acc, "accounts", "id", "risk_level:enum",
                          ~F.coalesce(F.col("risk_level").isin(*policy.RISK_LEVELS), F.lit(False))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- daily, SLA and moderator reports --------------------------------------------

def daily_metrics(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per UTC date: content, users, approvals, false positives, SLA, reviews, appeals."""
    sc = MJ._staged_content(spark, base)
    c = sc.groupBy(F.col("created_date").alias("metric_date")).agg(
        F.count_distinct("content_id").alias("total_content"), F.count_distinct("user_id").alias("unique_users"))
    nu = read_table(spark, base, "accounts").groupBy(F.to_date("created_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("new_users"))
    verdicts = read_table(spark, base, "review_verdicts")
    content = content_events(spark, base, ["user_id"])
    banned = (verdicts.where(F.col("user_banned")).join(content, "content_id")
              .groupBy(F.to_date("created_at").alias("metric_date"))
              .agg(F.count_distinct("user_id").alias("banned_users")))
    rt = verdicts.groupBy(F.to_date("created_at").alias("metric_date")).agg(
        F.avg("decision_time_seconds").alias("avg_review_time_seconds"))
    r = read_table(spark, base, "mod_results").groupBy(F.to_date("created_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("decision") == "approved").alias("_a"),
        F.count_if(F.col("decision") == "rejected").alias("_r"),
        F.count_if(F.col("is_appealed")).alias("appeals_submitted"),
        F.count_if(F.col("is_appealed") & (F.col("appeal_result") == "overturned")).alias("appeals_overturned"))
    st = MJ._staged_tasks(spark, base, as_of).groupBy(F.col("created_date").alias("metric_date")).agg(
        F.count_if(F.col("met_sla") == F.lit(True)).alias("_m"), F.count_if(F.col("met_sla") == F.lit(False)).alias("_b"))
    j = c
    for x in (nu, banned, rt, r, st):
        j = j.join(x, "metric_date", "full")
    counts = ["total_content", "unique_users", "new_users", "banned_users", "appeals_submitted",
              "appeals_overturned", "_n", "_a", "_r", "_m", "_b"]
    j = j.fillna(0, subset=counts)
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    out = j.select(
        "metric_date", *[F.col(x).cast("long").alias(x) for x in ("total_content", "unique_users", "new_users",
                                                                   "banned_users")],
        ratio("_a", "_n").alias("approval_rate"), ratio("appeals_overturned", "_r").alias("false_positive_rate"),
        F.when(F.col("_m") + F.col("_b") > 0, F.col("_m") / (F.col("_m") + F.col("_b"))).alias("sla_compliance_rate"),
        "avg_review_time_seconds",
        F.col("appeals_submitted").cast("long").alias("appeals_submitted"),
        F.col("appeals_overturned").cast("long").alias("appeals_overturned"))
    nonzero = (F.greatest(*[F.col(x) for x in ("total_content", "unique_users", "new_users", "banned_users",
                                               "appeals_submitted", "appeals_overturned")]) > 0)
    for x in ("approval_rate", "false_positive_rate", "sla_compliance_rate", "avg_review_time_seconds"):
        nonzero = nonzero | F.coalesce(F.col(x) != 0, F.lit(False))
    return out.where(nonzero)


def sla_metrics(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Hourly SLA metrics per priority (waits in seconds) and 7-day compliance."""
    t = ts_lit(as_of)
    tasks = read_table(spark, base, "review_tasks")
    # Whole microseconds, so that truncating to seconds never falls one short.
    wait = F.unix_micros(F.coalesce("completed_at", t)) - F.unix_micros("created_at")
    staged = M.task_sla(tasks, t).select("priority", "created_at", "created_hour", "met_sla", wait.alias("_wait"))

    def summary(df: DataFrame, keys: list) -> DataFrame:
        g = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("total_tasks"),
            F.count_if(F.col("met_sla") == F.lit(True)).alias("completed_within_sla"),
            F.count_if(F.col("met_sla") == F.lit(False)).alias("breached_sla"),
            (F.avg("_wait") / 1_000_000).cast("long").alias("avg_wait_seconds"),
            F.expr("max(_wait) div 1000000").alias("max_wait_seconds"))
        judged = F.col("completed_within_sla") + F.col("breached_sla")
        return g.withColumn("compliance_pct", F.when(judged > 0, F.lit(100.0) * F.col("completed_within_sla") / judged))

    hourly = summary(staged, ["created_hour", "priority"]).select(
        F.lit("hour").alias("period"), F.col("created_hour").alias("metric_hour"), "*").drop("created_hour")
    week = staged.where((F.col("created_at") > t - F.expr("INTERVAL 7 DAYS")) & (F.col("created_at") <= t))
    weekly = summary(week, ["priority"]).select(F.lit("7d").alias("period"), t.alias("metric_hour"), "*")
    cols = ["period", "metric_hour", "priority", "total_tasks", "completed_within_sla", "breached_sla",
            "avg_wait_seconds", "max_wait_seconds", "compliance_pct"]
    return hourly.select(*cols).unionByName(weekly.select(*cols))


def moderator_stats(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per moderator: workload, speed, SLA rate, overturn-based accuracy, types."""
    t = ts_lit(as_of)
    v = read_table(spark, base, "review_verdicts").where(F.col("created_at") <= t)
    tasks = read_table(spark, base, "review_tasks").select(
        F.col("id").alias("task_id"), (F.col("completed_at") <= F.col("sla_deadline")).alias("_in_sla"),
        F.lit(True).alias("_has_task"))
    over = (read_table(spark, base, "mod_results").where(F.col("appeal_result") == "overturned")
            .select("content_id").distinct().withColumn("_over", F.lit(True)))
    j = v.join(tasks, "task_id", "left").join(over, "content_id", "left")
    g = j.groupBy("moderator_id").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(F.col("created_at") >= F.date_trunc("day", t)).alias("today"),
        F.count_if(F.col("created_at") > t - F.expr("INTERVAL 7 DAYS")).alias("week"),
        F.count_if(F.col("created_at") > t - F.expr("INTERVAL 30 DAYS")).alias("month"),
        F.avg("decision_time_seconds").alias("mean_decision_seconds"),
        F.avg(F.when(F.col("_has_task"), F.coalesce(F.col("_in_sla"), F.lit(False)).cast("double"))).alias("sla_rate"),
        F.count_if(F.coalesce(F.col("_over"), F.lit(False))).alias("overturned"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("confirmed_violations")))).alias("violation_types"))
    return g.select("moderator_id", "decided", "today", "week", "month", "mean_decision_seconds", "sla_rate",
                    "overturned", (F.lit(1.0) - F.col("overturned") / F.col("decided")).alias("accuracy"),
                    "violation_types")


def result_report(spark: SparkSession, base: str, by: str = "decision") -> DataFrame:
    """Results per group (all, minute or decision): volume, approvals, latency, ranked types."""
    r = read_table(spark, base, "mod_results")
    if by == "all":
        group = F.lit("all")
    elif by == "minute":
        group = F.date_format(F.date_trunc("minute", "created_at"), "yyyy-MM-dd'T'HH:mm:ss")
    else:
        group = F.col("decision")
    r = r.withColumn("group", group)
    stats = r.groupBy("group").agg(
        F.count(F.lit(1)).alias("results"),
        (F.count_if(F.col("decision") == "approved") / F.count(F.lit(1))).alias("approval_rate"),
        F.avg("processing_time_ms").alias("avg_latency_ms"),
        F.percentile("processing_time_ms", F.lit(0.5)).alias("p50_ms"),
        F.percentile("processing_time_ms", F.lit(0.95)).alias("p95_ms"),
        F.percentile("processing_time_ms", F.lit(0.99)).alias("p99_ms"))
    types = (r.select("group", F.explode("violations").alias("v")).groupBy("group", "v").count()
              .groupBy("group").agg(F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("n"), "v"))).alias("s"))
              .select("group", F.transform("s", lambda x: x["v"]).alias("top_violations")))
    return (stats.join(types, "group", "left")
                 .withColumn("top_violations", F.coalesce("top_violations", F.array().cast("array<string>"))))


def retention_tiers(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Storage tier of each day partition of posts, chat and violations."""
    t = ts_lit(as_of)
    days = [
        read_table(spark, base, "posts").where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day")).count().withColumn("table_name", F.lit("posts")),
        read_table(spark, base, "chat_log").groupBy(F.to_date(F.timestamp_micros(
            F.round(F.col("sent_at") * 1e6).cast("long"))).alias("day")).count()
        .withColumn("table_name", F.lit("chat_log")),
        read_table(spark, base, "violations_log").groupBy(F.to_date("created_at").alias("day")).count()
        .withColumn("table_name", F.lit("violations_log")),
    ]
    d = days[0].unionByName(days[1]).unionByName(days[2])
    age = F.datediff(F.to_date(t), F.col("day"))
    tier = F.when(age <= 30, "hot").when(age <= 90, "warm").when(age <= 365, "cold").otherwise("expired")
    return d.select("table_name", "day", F.col("count").alias("rows"), age.cast("int").alias("age_days"),
                    tier.alias("tier"))


def dedupe_results(spark: SparkSession, base: str) -> DataFrame:
    """The newest result per content item (ties: larger id)."""
    r = read_table(spark, base, "mod_results")
    others = [c for c in r.columns if c != "content_id"]
    return (r.groupBy("content_id")
             .agg(F.max_by(F.struct(*others), F.struct("created_at", "id")).alias("r"))
             .select("content_id", "r.*"))
