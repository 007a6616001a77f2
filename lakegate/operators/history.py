"""Type-2 history (slowly changing dimensions).

Two forms of the same semantics:

* ``merge_*`` apply one run (a source snapshot) to a stored history: the daily job.
* ``history_from_snapshots_*`` compute the history of many snapshots at once with
  per-key windows, equal to applying the runs one after another.  Windows are keyed by
  the entity id, whose rows are bounded by the number of snapshots.

History columns: the source columns, ``scd_id``, ``valid_from``, ``valid_to`` (null or a chosen
end while open) and ``is_deleted`` ('True' / 'False').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakegate.functions.keys import surrogate_key

#: What to do with keys that a run no longer has.
DELETES = ("ignore", "invalidate", "new_record")


def _differs(a_cols, b_cols) -> Column:
    out = F.lit(False)
    for a, b in zip(a_cols, b_cols):
        out = out | ~a.eqNullSafe(b)
    return out


def latest_per_key(snapshot: DataFrame, key: str, updated_at: str, tiebreak: str) -> DataFrame:
    """One source row per key: exact repeats once; else latest ``updated_at``, then largest ``tiebreak``."""
    return _per_run(snapshot, key, None, [c for c in snapshot.columns], updated_at, tiebreak)


# One run at a time --------------------------------------------------------------

def merge_timestamp(history: DataFrame | None, source: DataFrame, key: str, updated_at: str) -> DataFrame:
    """Apply one source run with the timestamp strategy."""
    src = source.filter(F.col(updated_at).isNotNull())
    cols = source.columns
    new_rows = src.select(*cols, surrogate_key([F.col(key), F.col(updated_at)]).alias("scd_id"),
                          F.col(updated_at).alias("valid_from"), F.lit(None).cast(src.schema[updated_at].dataType)
                          .alias("valid_to"), F.lit("False").alias("is_deleted"))
    if history is None:
        return new_rows
    open_ = history.filter(F.col("valid_to").isNull())
    closed = history.filter(F.col("valid_to").isNotNull())
    s = src.select(F.col(key).alias("_k"), F.col(updated_at).alias("_u"))
    j = open_.join(s, open_[key] == s["_k"], "left")
    changed = F.col("_u").isNotNull() & (F.col("valid_from") < F.col("_u"))
    still = j.withColumn("valid_to", F.when(changed, F.col("_u")).otherwise(F.col("valid_to"))).select(*history.columns)
    open_ids = open_.select(F.col(key).alias("_k"), F.col("valid_from").alias("_vf"))
    nj = new_rows.join(open_ids, new_rows[key] == open_ids["_k"], "left")
    inserts = nj.filter(F.col("_k").isNull() | (F.col("_vf") < F.col("valid_from"))).select(*history.columns)
    return closed.unionByName(still).unionByName(inserts)


def merge_check(history: DataFrame | None, source: DataFrame, key: str, check_cols, run_ts: Column,
                deletes: str = "ignore", open_end: str | None = None) -> DataFrame:
    """Apply one source run with the check strategy, stamping changes with ``run_ts``.

    ``deletes``: 'ignore' leaves vanished keys open; 'invalidate' closes them; 'new_record' closes them and adds one
    tombstone.  A returning key closes its tombstone, if any, and opens a new version.  Open versions have ``open_end``
    as their ``valid_to``, null by default.
    """
    if deletes not in DELETES:
        raise ValueError(f"deletes must be one of {', '.join(DELETES)}")
    cols = source.columns
    ts_type = "timestamp_ntz"
    end = F.lit(open_end).cast(ts_type)
    new_rows = source.select(*cols, surrogate_key([F.col(key), run_ts.cast(ts_type)]).alias("scd_id"),
                             run_ts.cast(ts_type).alias("valid_from"), end.alias("valid_to"),
                             F.lit("False").alias("is_deleted"))
    if history is None:
        return new_rows
    open_ = history.filter(F.col("valid_to").eqNullSafe(end))
    closed = history.filter(~F.col("valid_to").eqNullSafe(end))
    s = source.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_s_{c}") for c in check_cols])
    j = open_.join(s, open_[key] == s["_k"], "left")
    present = F.col("_k").isNotNull()
    is_tomb = F.col("is_deleted") == "True"
    changed = present & (is_tomb | _differs([F.col(c) for c in check_cols], [F.col(f"_s_{c}") for c in check_cols]))
    vanished = ~present & ~is_tomb & F.lit(deletes != "ignore")
    j = j.withColumn("_close", changed | vanished)
    still = j.withColumn("valid_to", F.when(F.col("_close"), run_ts.cast(ts_type)).otherwise(F.col("valid_to")))
    parts = [closed, still.select(*history.columns)]
    if deletes == "new_record":
        tomb = j.filter(vanished).select(
            *cols, surrogate_key([F.col(key), run_ts.cast(ts_type)]).alias("scd_id"),
            run_ts.cast(ts_type).alias("valid_from"), end.alias("valid_to"), F.lit("True").alias("is_deleted"))
        parts.append(tomb)
    reopen = j.filter(changed).select(F.col(key).alias("_k2"))
    known = open_.select(F.col(key).alias("_k3"))
    fresh = new_rows.join(known, new_rows[key] == known["_k3"], "left_anti")
    again = new_rows.join(reopen, new_rows[key] == reopen["_k2"], "left_semi")
    parts += [again.select(*history.columns), fresh.select(*history.columns)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# All runs at once ---------------------------------------------------------------

def _runs(snapshots: DataFrame, run_col: str) -> DataFrame:
    """Distinct run times numbered 1..R (one row per run: a small table)."""
    return snapshots.select(run_col).distinct().select(
        run_col, F.row_number().over(Window.orderBy(run_col)).alias("_run"))


def history_from_snapshots_timestamp(snapshots: DataFrame, key: str, updated_at: str, run_col: str,
                                     value_cols, tiebreak: str) -> DataFrame:
    """Timestamp-strategy history of all runs: a run opens a version when its ``updated_at``
    is later than every earlier version of the key."""
    per_run = _per_run(snapshots, key, run_col, value_cols, updated_at, tiebreak)
    rows = per_run.filter(F.col(updated_at).isNotNull())
    w = Window.partitionBy(key).orderBy(run_col)
    rows = rows.withColumn("_prev_max", F.max(updated_at).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    versions = rows.filter(F.col("_prev_max").isNull() | (F.col(updated_at) > F.col("_prev_max")))
    wv = Window.partitionBy(key).orderBy(updated_at)
    return versions.select(
        *value_cols, surrogate_key([F.col(key), F.col(updated_at)]).alias("scd_id"),
        F.col(updated_at).alias("valid_from"), F.lead(updated_at).over(wv).alias("valid_to"),
        F.lit("False").alias("is_deleted"))


def _per_run(snapshots, key, run_col, value_cols, updated_at, tiebreak):
    """One row per (key, run): latest ``updated_at``, then largest ``tiebreak``, then the rest."""
    cols = list(dict.fromkeys([key, *value_cols, *([run_col] if run_col else [])]))
    s = snapshots.select(*cols).distinct()
    order = F.struct(F.col(updated_at).isNotNull().alias("a"), F.col(updated_at).alias("b"),
                     F.col(tiebreak).isNotNull().alias("c"), F.col(tiebreak).alias("d"),
                     F.struct(*[F.col(c) for c in value_cols]).alias("e"))
    group = [key, run_col] if run_col else [key]
    best = s.groupBy(*group).agg(F.max(F.struct(order.alias("o"), F.struct(*cols).alias("r"))).alias("m"))
    return best.select("m.r.*")


def history_from_snapshots_check(snapshots: DataFrame, key: str, check_cols, run_col: str, value_cols,
                                 updated_at: str, tiebreak: str, deletes: str = "ignore",
                                 open_end: str | None = None) -> DataFrame:
    """Check-strategy history of all runs; ``deletes`` and ``open_end`` as in :func:`merge_check`."""
    if deletes not in DELETES:
        raise ValueError(f"deletes must be one of {', '.join(DELETES)}")
    per_run = _per_run(snapshots, key, run_col, value_cols, updated_at, tiebreak)
    runs = _runs(snapshots, run_col)
    rows = per_run.join(F.broadcast(runs), run_col)
    w = Window.partitionBy(key).orderBy("_run")
    prev = [F.lag(c).over(w) for c in check_cols]
    rows = rows.withColumns({"_prev_run": F.lag("_run").over(w), "_next_run": F.lead("_run").over(w)})
    rows = rows.withColumn("_changed", _differs([F.col(c) for c in check_cols], prev))
    returned = F.col("_prev_run").isNotNull() & (F.col("_prev_run") + 1 < F.col("_run"))
    opens = F.col("_prev_run").isNull() | F.col("_changed")
    if deletes != "ignore":
        opens = opens | returned
    versions = rows.filter(opens).select(*value_cols, F.col(run_col).alias("_vf"), F.lit("False").alias("is_deleted"))
    events = versions
    if deletes != "ignore":
        last_run = runs.agg(F.max("_run")).scalar()
        gone = rows.filter(
            (F.col("_next_run").isNull() & (F.col("_run") < last_run))
            | (F.col("_next_run").isNotNull() & (F.col("_next_run") > F.col("_run") + 1)))
        nxt = runs.select(F.col("_run").alias("_gone_run"), F.col(run_col).alias("_gone_at"))
        tomb = gone.join(F.broadcast(nxt), F.col("_run") + 1 == F.col("_gone_run")).select(
            *value_cols, F.col("_gone_at").alias("_vf"), F.lit("True").alias("is_deleted"))
        events = events.unionByName(tomb)
    we = Window.partitionBy(key).orderBy("_vf")
    end = F.lit(open_end).cast("timestamp_ntz")
    out = events.select(
        *value_cols, surrogate_key([F.col(key), F.col("_vf")]).alias("scd_id"), F.col("_vf").alias("valid_from"),
        F.coalesce(F.lead("_vf").over(we), end).alias("valid_to"), "is_deleted")
    # a tombstone ends the version before it, whether it is kept or not
    return out.filter(F.col("is_deleted") == "False") if deletes == "invalidate" else out
