"""Chat moderation: text signals, per-user history features and decisions.

Two profiles share the text signals and differ in history rules:

``service``  trailing-minute rate limit, whole-history repeats, burst over the
             last ten messages;
``windowed`` clock-minute rate limit, repeats within the last 100 messages,
             exponentially smoothed velocity.

Per-user history is computed with :mod:`modspark.operators.sequence`, so a
flooding user is split across many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modspark import policy
from modspark.functions.text import (count_substring, count_terms, has_run, hex_prefix_md5,
                                     strip_ws, text_or_empty, upper_count)
from modspark.operators import sequence as S
from modspark.session import materialize

# Columns that no history feature needs once the text is read.
READ = ("text", "event_ts", "ingest_ts")
VELOCITY_ALPHA = 0.3
# Positive gaps per velocity block. A block plus its predecessor is the history a row
# sees; contributions older than one block carry a weight below 0.7 ** 512
# (about 1e-79) and vanish in double precision.
VELOCITY_BLOCK = 512


def prepare(messages: DataFrame) -> DataFrame:
    """Add ``text`` (null as empty), integer ``t_us`` and timestamp ``event_ts``."""
    return (messages.withColumn("text", text_or_empty("text"))
                    .withColumn("t_us", S.micros_of_seconds("sent_at"))
                    .withColumn("event_ts", F.timestamp_micros(F.col("t_us"))))


def caps_ratio(text: Column) -> Column:
    return upper_count(text).cast("double") / F.length(text).cast("double")


def service_spam_score(text: Column) -> Column:
    links = count_substring(text, "http://") + count_substring(text, "https://")
    caps = (F.length(text) > 0) & (caps_ratio(text) >= F.lit(0.7))
    score = (F.when(has_run(text, 5), F.lit(0.3)).otherwise(0.0)
             + F.when(caps, F.lit(0.3)).otherwise(0.0)
             + F.when(links >= 3, F.lit(0.4)).otherwise(0.0))
    return F.least(F.lit(1.0), score)


def toxicity_score(text: Column, words, weight: float) -> Column:
    return F.least(F.lit(1.0), count_terms(F.lower(text), words).cast("double") * F.lit(weight))


def has_blocked_phrase(text: Column) -> Column:
    lower = F.lower(text)
    out = None
    for p in policy.CHAT_BLOCKED_PHRASES:
        c = lower.contains(p)
        out = c if out is None else out | c
    return out


def add_signals(df: DataFrame) -> DataFrame:
    """Service-profile text signals: spam, toxicity, blocked phrase."""
    text = F.col("text")
    return (df.withColumn("spam_score", service_spam_score(text))
              .withColumn("toxicity_score", toxicity_score(text, policy.CHAT_TOXIC_WORDS, 0.25))
              .withColumn("has_blocked_phrase", has_blocked_phrase(text)))


def add_positions(df: DataFrame) -> DataFrame:
    """Each message's 1-based position in its user's (time, id) order."""
    return S.add_positions(df, "user_id", "t_us", "message_id", out="pos")


def add_trailing_counts(df: DataFrame) -> DataFrame:
    """``count_1m`` and ``count_5m``: the user's messages in the trailing window."""
    return S.recent_counts(df, "user_id", "t_us", "message_id", {"count_1m": 60, "count_5m": 300})


def add_minute_rank(df: DataFrame) -> DataFrame:
    """Rank of the message among the user's messages in its clock minute.

    Computed with the two-level position scan over one-second buckets inside
    each (user, minute), so a bot flooding within one minute is still spread
    over many tasks.
    """
    minute = F.floor(F.col("t_us") / F.lit(60 * S.US))
    keyed = df.withColumn("_um", F.to_json(F.struct(F.col("user_id"), minute.alias("m"))))
    ranked = S.add_positions(keyed, "_um", "t_us", "message_id", bucket_us=S.US, out="minute_rank")
    return ranked.drop("_um", "minute_rank_bucket")


def _in_bucket(*more: str) -> WindowSpec:
    """A user's messages of one position bucket, in order."""
    return Window.partitionBy("user_id", "pos_bucket", *more).orderBy("pos")


def _buckets() -> WindowSpec:
    """A user's position buckets, in order."""
    return Window.partitionBy("user_id").orderBy("pos_bucket")


def add_gap(df: DataFrame) -> DataFrame:
    """Seconds since the user's previous message (null for the first). Needs ``pos``."""
    out = S.with_carry(df, "user_id", "pos_bucket", {"_last": F.max_by("t_us", "pos")}, {"_before": F.lag("_last").over(_buckets())})
    previous = F.coalesce(F.lag("t_us").over(_in_bucket()), F.col("_before"))
    return out.withColumn("gap", (F.col("t_us") - previous).cast("double") / F.lit(1e6)).drop("_before")


def add_burst(df: DataFrame) -> DataFrame:
    """Service burst: >= 5 messages in 5 minutes and n / span > 2 over the last <= 10.

    Needs ``pos`` in the order of time. A burst spans less than five seconds, so its
    first message is in the same bucket or in the one before, and a user's fifth
    message is the first that can have five in 5 minutes.
    """
    recent = F.collect_list("t_us").over(_in_bucket().rowsBetween(-8, 0))
    out = S.with_carry(df.withColumns({"_recent": recent, "_number": F.row_number().over(_in_bucket())}), "user_id", "pos_bucket",
                       {"_last": F.max_by("_recent", "pos")}, {"_before": F.lag("_last").over(_buckets())})
    n = F.least(F.lit(10), F.col("pos"))
    beyond = (n - F.col("_number")).cast("int")  # how far back from the end of the bucket before
    first = (F.when(F.col("_number") >= 10, F.lag("t_us", 9).over(_in_bucket()))
              .when(beyond == 0, F.first("t_us").over(_in_bucket()))
              .when(beyond <= F.size("_before"), F.get("_before", F.size("_before") - beyond)))
    span = (F.col("t_us") - first).cast("double") / F.lit(1e6)
    burst = (F.col("pos") >= 5) & (span > 0) & (n.cast("double") / span > F.lit(2.0))
    return out.withColumn("is_burst", F.coalesce(burst, F.lit(False))).drop("_recent", "_number", "_before")


def add_hashes(df: DataFrame) -> DataFrame:
    lower = F.lower(F.col("text"))
    return (df.withColumn("service_hash", hex_prefix_md5(strip_ws(lower)))
              .withColumn("windowed_hash", hex_prefix_md5(lower)))


def add_service_repeats(df: DataFrame) -> DataFrame:
    """``service_repeat`` (an earlier message of the user has the same hash) and
    ``distinct_hashes`` (distinct hashes so far). Needs ``pos`` and hashes.

    A bucket gets a list that says for each of its hashes, in the order in which they
    first come, whether an earlier bucket had it."""
    key = ["user_id", "service_hash"]
    seen = F.row_number().over(Window.partitionBy(*key).orderBy("pos_bucket")) > 1
    before = (df.groupBy(*key, "pos_bucket").agg(F.min("pos").alias("_min")).withColumn("_seen", seen)
                .groupBy("user_id", "pos_bucket").agg(F.array_sort(F.collect_list(F.struct("_min", "_seen"))).alias("_before"), F.max("_seen").alias("_any"))
                .where("_any").select("user_id", "pos_bucket", F.col("_before._seen").alias("_before")))
    first = F.row_number().over(_in_bucket("service_hash")) == 1
    out = df.withColumn("_first", first).join(before, ["user_id", "pos_bucket"], "left")
    number = F.sum(F.col("_first").cast("int")).over(_in_bucket().rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    out = (out.withColumn("service_repeat", ~F.col("_first") | F.coalesce(F.get("_before", number - 1), F.lit(False)))
              .withColumn("_new", (~F.col("service_repeat")).cast("long")).drop("_first", "_before"))
    return S.running_sum(out, "user_id", "pos_bucket", "pos", "_new", "distinct_hashes").drop("_new")


def add_windowed_repeats(df: DataFrame, depth: int = 100) -> DataFrame:
    """``windowed_repeat``: one of the previous ``depth`` messages has the same
    lower-cased hash. The previous occurrence comes from a lag inside
    (user, hash, bucket). Those that repeat a message of an earlier bucket are at most
    ``depth`` in each bucket, so it gets the list of their positions."""
    key = ["user_id", "windowed_hash"]
    ends = df.groupBy(*key, "pos_bucket").agg(F.min("pos").alias("_min"), F.max("pos").alias("_max"))
    before = F.lag("_max").over(Window.partitionBy(*key).orderBy("pos_bucket"))
    across = (ends.withColumn("_before", before).where(F.col("_min") - F.col("_before") <= depth)
                  .groupBy("user_id", "pos_bucket").agg(F.collect_list("_min").alias("_across")))
    near = F.col("pos") - F.lag("pos").over(_in_bucket("windowed_hash")) <= depth
    return (df.join(across, ["user_id", "pos_bucket"], "left")
              .withColumn("windowed_repeat", F.coalesce(near, F.array_contains("_across", F.col("pos")), F.lit(False))).drop("_across"))


def add_velocity(df: DataFrame, alpha: float = VELOCITY_ALPHA) -> DataFrame:
    """``velocity`` v = alpha / gap + (1 - alpha) v_prev for gap > 0 (unchanged
    otherwise, 0 at the first message) and ``prev_velocity``. Needs ``gap``.

    With c the running count of positive gaps, v_n is the sum over earlier
    positive-gap rows k of (alpha / gap_k) x (1 - alpha) ^ (c_n - c_k). It is summed in
    blocks of ``VELOCITY_BLOCK`` positive gaps within a bucket. A block takes over the
    velocity at the end of the one before, and a bucket's first block that of the
    bucket before, which comes from the same sum over the ends of buckets.
    """
    fade = lambda c: F.pow(F.lit(1.0 - alpha), c.cast("double"))
    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positive = F.coalesce(F.col("gap") > 0, F.lit(False))
    term = F.when(positive, F.lit(alpha) / F.col("gap")).otherwise(F.lit(0.0))
    d = df.withColumn("_c", F.sum(positive.cast("long")).over(upto(_in_bucket()))).withColumn("_block", F.floor(F.col("_c") / VELOCITY_BLOCK))
    inside = F.col("_c") - F.col("_block") * VELOCITY_BLOCK
    d = d.withColumn("_own", fade(inside) * F.sum(term * fade(-inside)).over(upto(_in_bucket("_block"))))
    # The end of the block before, faded to the start of this one; what came before that has vanished.
    entry = F.when((F.col("_block") > 0) & (F.lag("_block").over(_in_bucket()) < F.col("_block")), F.lag("_own").over(_in_bucket()) * (1.0 - alpha))
    d = d.withColumn("_entry", entry).withColumn("_own", F.col("_own") + F.coalesce(F.last("_entry", True).over(upto(_in_bucket())) * fade(inside), F.lit(0.0)))

    ends = d.groupBy("user_id", "pos_bucket").agg(F.max("_c").alias("_n"), F.max_by("_own", "pos").alias("_end"))
    ends = ends.withColumn("_total", F.sum("_n").over(upto(_buckets()))).withColumn("_part", F.floor(F.col("_total") / VELOCITY_BLOCK))
    ends = ends.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_part", F.col("_part") + F.col("_copy"))
    since = F.col("_total") - (F.col("_part") - 1) * VELOCITY_BLOCK
    part = Window.partitionBy("user_id", "_part").orderBy("pos_bucket")
    ends = ends.withColumn("_end", fade(since) * F.sum(F.col("_end") * fade(-since)).over(upto(part))).where("_copy = 0")
    ends = ends.select("user_id", "pos_bucket", F.coalesce(F.lag("_end").over(_buckets()), F.lit(0.0)).alias("_before"))
    return (d.join(ends, ["user_id", "pos_bucket"], "left").withColumn("_before", F.coalesce("_before", F.lit(0.0))).withColumn("velocity", F.col("_own") + F.col("_before") * fade(F.col("_c")))
             .withColumn("prev_velocity", F.coalesce(F.lag("velocity").over(_in_bucket()), F.col("_before")))
             .drop("_c", "_block", "_own", "_entry", "_before"))


def positioned(messages: DataFrame, read_text: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Prepared messages with their per-user positions, computed once.

    Every history feature joins or unions this table with itself, so it is
    materialized rather than recomputed (and re-deduplicated) per branch. With
    ``read_text``, which adds what is wanted of the text, the text itself stays behind.
    Rows are dealt by user and bucket, as most features need them.
    """
    df = prepare(messages)
    return materialize(add_positions(read_text(df).drop(*READ) if read_text else df)).repartition("user_id", "pos_bucket")


def service_text(df: DataFrame) -> DataFrame:
    """What the service profile reads in the text."""
    return add_signals(add_hashes(df)).drop("windowed_hash")


def windowed_text(df: DataFrame) -> DataFrame:
    """What the windowed profile reads in the text."""
    text = F.col("text")
    return (add_hashes(df).drop("service_hash").withColumn("text_spam", windowed_text_spam(text))
            .withColumn("toxicity_score", toxicity_score(text, policy.WINDOWED_TOXIC_WORDS, 0.3)))


def features(messages: DataFrame, profile: str = "service") -> DataFrame:
    """All history features one profile needs."""
    if profile == "service":
        return add_trailing_counts(add_burst(add_service_repeats(positioned(messages, service_text))))
    df = add_velocity(add_gap(add_windowed_repeats(positioned(messages, windowed_text))))
    # Positions are counted in buckets of a clock minute.
    return add_trailing_counts(df.withColumn("minute_rank", F.row_number().over(_in_bucket())))


def decide_service(df: DataFrame) -> DataFrame:
    """Service-profile decision from the features of :func:`features`."""
    spam = F.col("spam_score") > 0.8
    toxic = F.col("toxicity_score") > 0.85
    repeat = F.col("service_repeat") & (F.col("distinct_hashes") > 3)
    limited = F.col("count_1m") > 10
    phrase = F.col("has_blocked_phrase")
    violations = F.array_compact(F.array(
        F.when(spam, F.lit("spam")), F.when(toxic, F.lit("harassment")),
        F.when(repeat, F.lit("spam")), F.when(phrase, F.lit("spam"))))
    severity = F.greatest(F.when(spam, 2).otherwise(0), F.when(toxic, 3).otherwise(0),
                          F.when(repeat, 1).otherwise(0), F.when(F.col("is_burst"), 1).otherwise(0),
                          F.when(phrase, 2).otherwise(0))
    reject = spam | toxic | repeat | limited | phrase
    return df.select(
        "message_id", "user_id", "channel_id", "sent_at",
        F.when(reject, "rejected").otherwise("approved").alias("decision"),
        F.when(reject, "block").otherwise("allow").alias("action"),
        severity.alias("severity"), violations.alias("violations"),
        "spam_score", "toxicity_score",
        F.col("count_1m").alias("user_message_count_1m"),
        F.col("count_5m").alias("user_message_count_5m"),
        limited.alias("is_rate_limited"),
        F.col("service_repeat").alias("is_repeat_message"),
        F.col("is_burst").alias("is_burst_detected"))


def windowed_text_spam(text: Column) -> Column:
    """The part of the windowed spam score that the text alone gives."""
    caps = (F.length(text) > 0) & (caps_ratio(text) > F.lit(0.7))
    return (F.when(count_substring(text, "http") > 2, F.lit(0.4)).otherwise(0.0)
            + F.when(caps, F.lit(0.3)).otherwise(0.0))


def decide_windowed(df: DataFrame) -> DataFrame:
    """Windowed-profile decision from the features of :func:`features`."""
    spam_score = F.least(F.lit(1.0),
                         F.col("text_spam")
                         + F.when(F.col("prev_velocity") > 1.0, F.lit(0.3)).otherwise(0.0))
    d = df.withColumn("spam_score", spam_score)
    spam = F.col("spam_score") > 0.7
    toxic = F.col("toxicity_score") > 0.8
    repeat = F.col("windowed_repeat")
    limited = F.col("minute_rank") > 10
    burst = F.coalesce((F.col("gap") < 0.5) & (F.col("prev_velocity") > 2.0), F.lit(False))
    violations = F.array_compact(F.array(
        F.when(spam, F.lit("spam")), F.when(toxic, F.lit("harassment")), F.when(repeat, F.lit("spam"))))
    severity = F.greatest(F.when(spam, 2).otherwise(0), F.when(toxic, 3).otherwise(0),
                          F.when(repeat, 1).otherwise(0))
    reject = spam | toxic | limited
    return d.select(
        "message_id", "user_id", "channel_id", "sent_at",
        F.when(reject, "rejected").otherwise("approved").alias("decision"),
        F.when(reject, "block").otherwise("allow").alias("action"),
        severity.alias("severity"), violations.alias("violations"),
        "spam_score", "toxicity_score",
        F.col("minute_rank").cast("long").alias("user_message_count_1m"),
        F.col("count_5m").alias("user_message_count_5m"),
        limited.alias("is_rate_limited"), repeat.alias("is_repeat_message"),
        burst.alias("is_burst_detected"), "velocity")


def moderate_chat(messages: DataFrame, profile: str = "service") -> DataFrame:
    """One decision per message under ``profile`` ("service" or "windowed")."""
    f = features(messages, profile)
    return decide_service(f) if profile == "service" else decide_windowed(f)


def moderate_in_arrival_order(messages: DataFrame) -> DataFrame:
    """Windowed-profile decisions where each message is judged with those that arrived before it."""
    df = windowed_text(prepare(messages).withColumn("_arrived", F.unix_micros("ingest_ts"))).drop(*READ)
    df = materialize(S.add_positions(df, "user_id", "_arrived", "message_id", out="pos")).repartition("user_id", "pos_bucket")
    df = add_velocity(add_gap(add_windowed_repeats(df))).withColumn("_minute", F.floor(F.col("t_us") / F.lit(60 * S.US)))
    df = df.withColumn("minute_rank", F.row_number().over(Window.partitionBy("user_id", "_minute").orderBy("pos")))
    return decide_windowed(df.withColumn("count_5m", F.lit(None).cast("long")))
