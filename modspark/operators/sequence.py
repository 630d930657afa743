"""Per-key ordered computations that stay parallel when one key is huge.

A chat flood can make one user a third of all rows. A window partitioned by
user alone would put that user's whole history into one task, so every
per-user sequence computation here is split into bounded pieces:

* positions come from a two-level scan: row numbers inside (key, time bucket)
  plus the row counts of the key's earlier buckets (a small aggregate);
* what a row needs of earlier buckets comes as one small row for each bucket;
* trailing time-range counts are differences of positions, read off by probes at
  the start of each range; positions add up over seconds and hours;
* running sums use the same two-level scan as positions.

Times are integer microseconds so that "exactly 60 s older" is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000


def micros_of_seconds(col: str | Column) -> Column:
    """Epoch seconds (double) to integer epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(float(US))).cast("long")


def _prefix_over_buckets(df: DataFrame, key: str, bucket: str, value: str, out: str) -> DataFrame:
    """Per (key, bucket): the sum of ``value`` over the key's earlier buckets."""
    totals = df.groupBy(key, bucket).agg(F.sum(value).alias("_t"))
    w = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(key, bucket, F.coalesce(F.sum("_t").over(w), F.lit(0)).cast("long").alias(out))


def add_positions(df: DataFrame, key: str, time_us: str, tie: str | tuple[str, ...],
                  bucket_us: int = 60 * US, out: str = "pos") -> DataFrame:
    """1-based position of each row in its key's (time, tie) order.

    ``tie`` is one column or a tuple of columns that orders rows of equal time.
    """
    ties = (tie,) if isinstance(tie, str) else tuple(tie)
    b = df.withColumn("_b", F.floor(F.col(time_us) / F.lit(bucket_us)))
    rn = F.row_number().over(Window.partitionBy(key, "_b").orderBy(time_us, *ties))
    b = b.withColumn("_rn", rn).withColumn("_one", F.lit(1))
    offsets = _prefix_over_buckets(b, key, "_b", "_one", "_off")
    return (b.join(offsets, [key, "_b"], "left")
             .withColumn(out, F.col("_off") + F.col("_rn"))
             .drop("_rn", "_one", "_off")
             .withColumnRenamed("_b", f"{out}_bucket"))


def running_sum(df: DataFrame, key: str, bucket: str, order_col: str, value: str,
                out: str) -> DataFrame:
    """Running sum of ``value`` per key in ``order_col`` order (this row included).

    ``bucket`` must be non-decreasing along ``order_col`` within a key.
    """
    w = (Window.partitionBy(key, bucket).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("_in", F.sum(value).over(w))
    offsets = _prefix_over_buckets(df, key, bucket, value, "_off")
    return (inner.join(offsets, [key, bucket], "left")
                 .withColumn(out, (F.col("_off") + F.col("_in")).cast("long"))
                 .drop("_in", "_off"))


def with_carry(df: DataFrame, key: str, bucket: str, last: dict[str, Column], carry: dict[str, Column]) -> DataFrame:
    """``df`` with values that each bucket takes over from the earlier ones of its key.

    ``last`` aggregates a bucket to one row; ``carry`` are window expressions over those
    rows. Only they are shuffled: rows that are already
    dealt by key and bucket stay where they are."""
    totals = df.groupBy(key, bucket).agg(*[c.alias(n) for n, c in last.items()])
    return df.join(totals.select(key, bucket, *[c.alias(n) for n, c in carry.items()]), [key, bucket], "left")


def trailing_counts(df: DataFrame, key: str, time_us: str, tie: str, spans_s: dict[str, int],
                    cell_us: int = US, group_us: int = 3600 * US) -> DataFrame:
    """Counts of the key's rows in (t - span, t] that come at or before this row.

    Adds one column per entry of ``spans_s`` to ``df``; ``tie`` orders rows of
    equal time and is unique within a key. A count is the row's position less the
    number of rows up to t - span, which a probe placed there reads off. Rows and
    probes are numbered within cells of ``cell_us``; cells add up within groups of
    ``group_us`` and groups within the key. So no task holds more of a key than
    one cell's rows or one group's cells, however fast the key floods.
    """
    def side(name: str | None, span: int) -> DataFrame:
        return df.select(F.col(key).alias("_k"), F.col(tie).alias("_id"), (F.col(time_us) - span * US).alias("_at"),
                         F.lit(name).cast("string").alias("_name"), F.lit(int(name is None)).alias("_one"))

    u = side(None, 0)
    for name, span in spans_s.items():
        u = u.unionByName(side(name, span))
    u = u.withColumns({"_group": F.floor(F.col("_at") / group_us), "_cell": F.floor(F.col("_at") / cell_us)})
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    cells = u.groupBy("_k", "_group", "_cell").agg(F.sum("_one").alias("_n"))
    groups = cells.groupBy("_k", "_group").agg(F.sum("_n").alias("_n")).select(
        "_k", "_group", F.coalesce(F.sum("_n").over(before("_k", "_group")), F.lit(0)).alias("_groups"))
    cells = cells.select("_k", "_group", "_cell", F.coalesce(F.sum("_n").over(before("_k", "_group", "_cell")), F.lit(0)).alias("_cells"))
    # A probe comes after all rows of its own instant.
    inside = (Window.partitionBy("_k", "_cell").orderBy("_at", F.desc("_one"), "_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upto = (u.withColumn("_in", F.sum("_one").over(inside)).join(cells, ["_k", "_group", "_cell"]).join(groups, ["_k", "_group"])
             .withColumn("_upto", F.col("_in") + F.col("_cells") + F.col("_groups")))
    position = F.max(F.when(F.col("_name").isNull(), F.col("_upto")))
    counts = upto.groupBy("_k", "_id").agg(
        *[(position - F.max(F.when(F.col("_name") == name, F.col("_upto")))).cast("long").alias(name) for name in spans_s])
    return df.join(counts, (F.col(key) == F.col("_k")) & (F.col(tie) == F.col("_id"))).drop("_k", "_id")


def recent_counts(df: DataFrame, key: str, time_us: str, tie: str, spans_s: dict[str, int]) -> DataFrame:
    """:func:`trailing_counts` for short spans, in one shuffle.

    Time is cut into cells as long as the longest span. Each row also goes to the
    next cell, so a cell sees all rows that count there, and no task holds more of a
    key than two cells. A count is a row's number less the rows before its span."""
    cell = max(spans_s.values()) * US
    own = F.floor(F.col(time_us) / cell)
    copies = df.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("_cell", own + F.col("_copy"))
    # A copy only counts, so it leaves the other columns behind.
    halo = copies.withColumns({c: F.when(F.col("_copy") == 0, F.col(c)) for c in df.columns if c not in (key, time_us, tie)})
    inside = Window.partitionBy(key, "_cell")
    counted = halo.withColumn("_n", F.row_number().over(inside.orderBy(time_us, tie)))
    for name, span in spans_s.items():
        before = inside.orderBy(time_us).rangeBetween(Window.unboundedPreceding, -span * US)
        counted = counted.withColumn(name, F.col("_n") - F.count(F.lit(1)).over(before))
    return counted.where("_copy = 0").drop("_copy", "_cell", "_n")


def sums_before(probes: DataFrame, events: DataFrame, key: str, time_us: str, values: tuple[str, ...],
                bucket_us: int = 3600 * US) -> DataFrame:
    """``probes`` with the sums of ``values`` over the key's ``events`` before the probe's instant.

    Events at that instant don't count. Both sides have ``key`` and ``time_us``;
    sums run within time buckets and over the totals of earlier ones."""
    u = (probes.withColumn("_probe", F.lit(1)).unionByName(events.select(key, time_us, *values, F.lit(0).alias("_probe")), allowMissingColumns=True)
               .withColumn("_b", F.floor(F.col(time_us) / bucket_us)))
    within = Window.partitionBy(key, "_b").orderBy(time_us, F.desc("_probe")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = (u.groupBy(key, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
               .select(key, "_b", *[F.sum(f"_t_{v}").over(earlier).alias(f"_o_{v}") for v in values]))
    zero = F.lit(0)
    return (u.withColumns({v: F.sum(v).over(within) for v in values}).where("_probe = 1").join(totals, [key, "_b"], "left")
             .withColumns({v: F.coalesce(v, zero) + F.coalesce(f"_o_{v}", zero) for v in values})
             .select(*probes.columns, *values))
