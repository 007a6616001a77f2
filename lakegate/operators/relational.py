"""Reusable relational operators written for skewed data.

A key may hold a third of all rows, so nothing here sends one key's rows to a single
task:

* first/best row per key is a grouped ``min``/``max`` of a struct (map-side combine);
* order-dependent operations per key (previous value, forward/backward fill) are a scan over
  even ranges of the sorted rows: each range works alone and hands on only its edge value;
* global positions come from a range-partitioned sort plus per-partition offsets;
* exact quantiles pick order statistics from that numbering instead of collecting values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakegate.session import cut_lineage


def _cols(cols):
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def sort_key(order_cols, descending=(), nulls_last: bool = True) -> Column:
    """A struct that sorts like ``order_cols`` under ``min`` (nulls last, chosen columns descending)."""
    parts = []
    for i, c in enumerate(order_cols):
        col = _c(c)
        name = c if isinstance(c, str) else f"c{i}"
        if nulls_last:
            parts.append(col.isNull().alias(f"_n{i}"))
        parts.append((-col if name in descending else col).alias(f"_v{i}"))
    return F.struct(*parts)


def first_per_key(df: DataFrame, keys, order_cols, descending=()) -> DataFrame:
    """Whole first row per key by ``order_cols`` (nulls last), remaining columns as tie-break.

    Grouped ``min`` over (sort key, row): partial aggregation before the shuffle.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    order = sort_key([*order_cols, *rest], descending)
    kept = df.groupBy(*keys).agg(F.min(F.struct(order.alias("o"), F.struct(*df.columns).alias("r"))).alias("m"))
    return kept.select("m.r.*")


def in_ranges(df: DataFrame, key: str, order_cols) -> DataFrame:
    """Cut the rows, sorted by key and order, into even ranges and number them in ``_bucket``.

    The borders come from a sample of the data, so a key with many rows gets many ranges, however close in time its rows
    are.  The rows are stored once: sorting again could cut elsewhere.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order_cols)
    return cut_lineage(ranged.withColumn("_bucket", F.spark_partition_id()))


def _previous_in_key(b: DataFrame, key: str, order_cols, value_cols, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` (the value of the previous row of the same key) and ``is_first``.

    The first row of a key in a range takes the last row of the nearest earlier range, from
    a table with one row for each key and range.  A null key is a group of its own.
    """
    value_cols = _cols(value_cols)
    order = [F.col(c) for c in order_cols]
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w))
    for c in value_cols:
        b = b.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    last = b.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    last = last.select(key, "_bucket", F.lag("_last").over(wb).alias("_prev_bucket_last"))
    joined = b.join(last, [b[key].eqNullSafe(last[key]), b["_bucket"] == last["_bucket"]], "left").drop(
        last[key]).drop(last["_bucket"])
    first_in_bucket = F.col("_rn") == 1
    out = joined.withColumns({
        f"{prefix}{c}": F.when(first_in_bucket, F.col("_prev_bucket_last")[c]).otherwise(F.col(f"{prefix}{c}"))
        for c in value_cols
    }).withColumn("is_first", first_in_bucket & F.col("_prev_bucket_last").isNull())
    return out.drop("_rn", "_prev_bucket_last")


def changes_only(df: DataFrame, key: str, value: str, order_cols) -> DataFrame:
    """Rows that are their key's first or whose value differs (null-safe) from the previous row."""
    marked = _previous_in_key(in_ranges(df, key, order_cols), key, order_cols, [value], prefix="_prev_")
    keep = F.col("is_first") | ~F.col(value).eqNullSafe(F.col(f"_prev_{value}"))
    return marked.filter(keep).drop(f"_prev_{value}", "is_first", "_bucket")


def _fill_one_way(b: DataFrame, key: str, value: str, order_cols, forward: bool, out: str) -> DataFrame:
    # Both ways look back at rows already passed, the backward fill in reverse order: a frame that reaches from each row to
    # the end would be gone through anew for every row.
    turn = F.asc if forward else F.desc
    past = Window.partitionBy(key, "_bucket").orderBy(*[turn(c) for c in order_cols]).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn(out, F.last(value, ignorenulls=True).over(past))
    pick = (F.max_by if forward else F.min_by)(F.col(value), F.struct(*order_cols))
    passed_buckets = Window.partitionBy(key).orderBy(turn("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = F.last("_edge", ignorenulls=True).over(passed_buckets)
    # Per (key, bucket): the non-null value at the bucket's edge; one small row per bucket.
    nonnull = b.filter(F.col(value).isNotNull()).groupBy(key, "_bucket").agg(pick.alias("_edge"))
    buckets = b.select(key, "_bucket").distinct()
    per_bucket = buckets.join(nonnull, [buckets[key].eqNullSafe(nonnull[key]),
                                        buckets["_bucket"] == nonnull["_bucket"]], "left").select(
        buckets[key], buckets["_bucket"], nonnull["_edge"])
    carried = per_bucket.select(key, "_bucket", carry.alias("_carry"))
    joined = b.join(carried, [b[key].eqNullSafe(carried[key]), b["_bucket"] == carried["_bucket"]], "left").drop(
        carried[key]).drop(carried["_bucket"])
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def fill_directional(df: DataFrame, key: str, value: str, order_cols) -> DataFrame:
    """Add ``<value>_ffill`` and ``<value>_bfill``: last non-null at or before / first at or after."""
    f = _fill_one_way(in_ranges(df, key, order_cols), key, value, order_cols, True, f"{value}_ffill")
    return _fill_one_way(f, key, value, order_cols, False, f"{value}_bfill").drop("_bucket")


def number_rows(df: DataFrame, order_cols, n_partitions: int | None = None) -> DataFrame:
    """Add ``row_no`` = 1, 2, ... in ``order_cols`` order over the whole table.

    The table is range-partitioned and sorted; each partition's rows are numbered by
    position and shifted by the row count of the partitions before it.  Only the
    per-partition counts (one row per partition) travel to a single window.  The sorted rows
    are stored once, since sorting them again for the counts could cut the ranges elsewhere.
    Rows that tie on every order column get their numbers in any order, but keep them.
    """
    order = [_c(c) for c in order_cols]
    n = n_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn("row_no", (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")).drop(
        "_pid", "_mid", "_off")


def exact_quantiles(long: DataFrame, group: str, value: str, probs) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p * (n - 1).

    Values are numbered by one distributed sort; only the order statistics needed are
    joined back (a few rows per group), so no group is ever collected in one task.
    """
    vals = long.filter(F.col(value).isNotNull()).select(group, value)
    numbered = number_rows(vals, [group, value])
    stats = numbered.groupBy(group).agg(F.min("row_no").alias("_first"), F.count(F.lit(1)).alias("_n"))
    pos = stats.select(group, "_first", "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = pos.withColumn("_x", F.col("p") * (F.col("_n") - 1)).withColumns({
        "_lo": F.col("_first") + F.floor("_x"), "_hi": F.col("_first") + F.ceil("_x"),
        "_frac": F.col("_x") - F.floor("_x")})
    need = pos.select(F.col("_lo").alias("row_no")).union(pos.select(F.col("_hi").alias("row_no"))).distinct()
    picked = numbered.join(F.broadcast(need), "row_no", "left_semi").select("row_no", F.col(value).alias("_v"))
    lo = picked.select(F.col("row_no").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(F.col("row_no").alias("_hi"), F.col("_v").alias("_vhi"))
    res = pos.join(lo, "_lo").join(hi, "_hi")
    return res.select(group, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("q"))


def unpivot(df: DataFrame, ids, columns, var_name: str = "variable", value_name: str = "value",
            cast: str | None = None) -> DataFrame:
    """Wide to long (melt): one row per id tuple and listed column."""
    cols = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    return df.select(*ids, *cols).unpivot(list(ids), list(columns), var_name, value_name)


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """count, mean, std (sample), min, 25%, 50%, 75%, max per column, long format."""
    long = unpivot(df, [], columns, "column_name", "value", cast="double")
    base = long.groupBy("column_name").agg(
        F.count("value").cast("double").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    basic = base.unpivot(["column_name"], ["count", "mean", "std", "min", "max"], "statistic", "value")
    q = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75]).select(
        "column_name", F.concat((F.col("p") * 100).cast("int").cast("string"), F.lit("%")).alias("statistic"),
        F.col("q").alias("value"))
    return basic.unionByName(q)


def describe_text(df: DataFrame, columns) -> DataFrame:
    """count, distinct count, commonest value (ties by smallest) and its frequency per column."""
    long = unpivot(df, [], columns, "column_name", "value", cast="string").filter(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("t"),
    ).select("column_name", "count", "unique", F.col("t.v").alias("top"), (-F.col("t.neg")).alias("freq"))


def value_counts(df: DataFrame, column: str, null_label: str | None = None) -> DataFrame:
    """Frequencies of a column's values; nulls dropped unless given a label."""
    c = F.col(column).cast("string")
    if null_label is not None:
        c = F.coalesce(c, F.lit(null_label))
    out = df.select(c.alias(column))
    if null_label is None:
        out = out.filter(F.col(column).isNotNull())
    return out.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, non-null and null counts for every column in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}")
                                                 for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                              F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(df.columns)])
    return one.select("_rows", F.inline(rows)).select(
        "ordinal", "column_name", F.col("_rows").alias("rows"), "non_null",
        (F.col("_rows") - F.col("non_null")).alias("nulls"))


def keyword_counts(df: DataFrame, column: str, words) -> DataFrame:
    """Rows whose text contains each word (case-sensitive), one aggregate pass."""
    one = df.agg(*[F.count_if(F.col(column).contains(w)).alias(f"_k{i}") for i, w in enumerate(words)])
    return one.select(F.inline(F.array(*[F.struct(F.lit(w).alias("keyword"), F.col(f"_k{i}").alias("rows"))
                                         for i, w in enumerate(words)])))


def list_agg_capped(df: DataFrame, keys, column: str, sep: str, limit: int) -> DataFrame:
    """The first ``limit`` non-null values per key in binary order, joined by ``sep``, plus the count.

    Values are ranked per key with a window limited to the top ``limit`` rows
    (``WindowGroupLimit`` prunes before the shuffle), so only ``limit`` values per key
    are ever gathered.
    """
    keys = _cols(keys)
    vals = df.filter(F.col(column).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(column).cast("binary"))
    top = vals.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
    joined = top.groupBy(*keys).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_r", column))), lambda s: s[column]), sep).alias("_joined"))
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_count"))
    return counts.join(joined, [counts[k].eqNullSafe(joined[k]) for k in keys], "left").select(
        *[counts[k] for k in keys], "_joined", "_count")


def number_series(spark, n_col_df: DataFrame, n_col: str) -> DataFrame:
    """Integers 1..n where n comes from a one-row frame; n <= 0 or null fails the job."""
    checked = n_col_df.select(F.when(F.col(n_col) > 0, F.col(n_col)).otherwise(
        F.raise_error(F.lit("series length must be positive"))).cast("bigint").alias("_n"))
    return checked.select(F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("k"))


def date_spine(spark, start: str, end: str, inclusive: bool = False) -> DataFrame:
    """One row per day from start up to end (end excluded unless ``inclusive``)."""
    last = F.lit(end).cast("date") if inclusive else F.date_sub(F.lit(end).cast("date"), 1)
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), last)).alias("day"))


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, tiebreak: str) -> DataFrame:
    """Sessions per key: events at most ``gap_seconds`` apart (inclusive) form one session.

    Returns (key, session_start, session_end = last event + gap, num_events).  A session
    start is an event whose previous event of the key is absent or more than the gap
    earlier; every event then takes the latest start at or before it (a forward fill).
    Both steps scan even ranges of the sorted events and the final count is a
    grouped aggregate, so a key holding a third of all events is split across tasks
    (unlike a plain session-window aggregate, which sorts each key in one task).
    """
    order = [ts, tiebreak]
    prev = _previous_in_key(in_ranges(df.select(key, ts, tiebreak), key, order), key, order, [ts], prefix="_prev_")
    starts = prev.withColumn("_start", F.when(
        F.col(f"_prev_{ts}").isNull()
        | (F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(F.col(f"_prev_{ts}").cast("timestamp"))
           > gap_seconds * 1_000_000), F.col(ts))).drop(f"_prev_{ts}", "is_first")
    filled = _fill_one_way(starts, key, "_start", order, True, "session_start")
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    return filled.groupBy(key, "session_start").agg(
        (F.max(ts) + gap).alias("session_end"), F.count(F.lit(1)).alias("num_events"))


def project(df: DataFrame, columns, rename: dict | None = None, default=None) -> DataFrame:
    """Select ``columns`` (renamed by ``rename``); a column the frame lacks becomes ``default``."""
    rename = rename or {}
    out = []
    for c in columns:
        src = F.col(f"`{c}`") if c in df.columns else F.lit(default)
        out.append(src.alias(rename.get(c, c)))
    return df.select(*out)


class DuplicateCellError(ValueError):
    """A long-to-wide reshape found two values for one cell."""


def pivot(df: DataFrame, index, column: str, value: str, values=None) -> DataFrame:
    """Long to wide with one column per ``column`` value; two rows for one cell is an error.

    The duplicate check is a grouped count (a cheap pass); listing ``values`` avoids the
    extra job Spark runs to find the distinct pivot values.
    """
    index = [index] if isinstance(index, str) else list(index)
    dup = df.groupBy(*index, column).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateCellError(f"index {index} and column {column} do not identify one cell")
    return df.groupBy(*index).pivot(column, values).agg(F.first(value))


def copy_numbers(df: DataFrame, keys, order_col: str, out: str = "copy_no") -> DataFrame:
    """Number the rows sharing ``keys`` 1..n without sending a group to a single task.

    Rows are numbered inside (keys, input partition) and shifted by the row counts of the
    group's earlier input partitions (a small table: one row per group and partition).
    Within a group the numbers are a permutation of 1..n, so when the rows of a group are
    identical copies the set of numbered rows is the same on every run.
    """
    keys = list(keys)
    # Partition ids must be the same in both branches below, so the tagged rows are
    # materialised once (a reliable checkpoint) before they are numbered and counted.
    tagged = cut_lineage(df.withColumn("_pid", F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy(*keys, "_pid").orderBy(order_col))
    tagged = tagged.withColumn("_local", local)
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    counts = tagged.groupBy(*renamed, F.col("_pid").alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    knames = [f"_k{i}" for i in range(len(keys))]
    offsets = counts.select(*knames, "_p", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*knames).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    cond = [F.col(k).eqNullSafe(F.col(kn)) for k, kn in zip(keys, knames)] + [F.col("_pid") == F.col("_p")]
    joined = tagged.join(offsets, cond, "left")
    return joined.select(*df.columns, (F.col("_off") + F.col("_local")).alias(out))
