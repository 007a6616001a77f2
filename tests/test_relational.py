"""Skew-safe ordered operators against brute-force pandas versions on built rows with odd values."""

import datetime as dt
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lakegate.operators import relational as rel


def quotes(spark, n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 10, 1)
    rows = []
    for i in range(n):
        sym = rnd.choice(["HOT", "HOT", "HOT", "B", "C", None])
        price = rnd.choice([None, 1.0, 1.0, 2.0, 3.0])
        rows.append((sym, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3)), i % 3, i, price))
    return spark.createDataFrame(rows, "symbol string, ts timestamp, partition int, offset bigint, price double")


def brute_prev(pdf):
    pdf = pdf.sort_values(["symbol", "ts", "partition", "offset"], na_position="first")
    out = {}
    for _, g in pdf.groupby("symbol", dropna=False, sort=False):
        prev = None
        first = True
        for r in g.itertuples():
            out[r.offset] = (first, prev)
            first, prev = False, r.price
    return out


def test_changes_only_matches_brute_force(spark):
    df = quotes(spark)
    got = rel.changes_only(df, "symbol", "price", ["ts", "partition", "offset"])
    kept = sorted(r.offset for r in got.collect())
    pdf = df.toPandas()
    prev = brute_prev(pdf)
    expect = []
    for r in pdf.itertuples():
        first, p = prev[r.offset]
        same = (pd.isna(r.price) and pd.isna(p)) or (not pd.isna(r.price) and not pd.isna(p) and r.price == p)
        if first or not same:
            expect.append(r.offset)
    assert kept == sorted(expect)


def test_prices_1_1_2_1_give_1_2_1(spark):
    rows = [("S", dt.datetime(2025, 1, 1, 0, i), 0, i, p) for i, p in enumerate([1.0, 1.0, 2.0, 1.0])]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, partition int, offset bigint, price double")
    got = rel.changes_only(df, "symbol", "price", ["ts", "partition", "offset"])
    assert [r.price for r in got.orderBy("offset").collect()] == [1.0, 2.0, 1.0]


def test_fill_directional_matches_pandas(spark):
    df = quotes(spark, seed=11)
    got = rel.fill_directional(df, "symbol", "price", ["ts", "partition", "offset"])
    res = {r.offset: (r.price_ffill, r.price_bfill) for r in got.collect()}
    pdf = df.toPandas().sort_values(["ts", "partition", "offset"])
    pdf["key"] = pdf["symbol"].fillna("<null>")
    pdf["ff"] = pdf.groupby("key")["price"].ffill()
    pdf["bf"] = pdf.groupby("key")["price"].bfill()
    for r in pdf.itertuples():
        f, b = res[r.offset]
        assert (pd.isna(f) and pd.isna(r.ff)) or f == r.ff
        assert (pd.isna(b) and pd.isna(r.bf)) or b == r.bf


def test_backward_fill_example(spark):
    rows = [("S", dt.datetime(2025, 1, 1, 0, i), 0, i, p) for i, p in enumerate([10.0, None, None, 25.0, None])]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, partition int, offset bigint, price double")
    got = rel.fill_directional(df, "symbol", "price", ["ts", "partition", "offset"])
    assert [r.price_bfill for r in got.orderBy("offset").collect()] == [10.0, 25.0, 25.0, 25.0, None]
    assert [r.price_ffill for r in got.orderBy("offset").collect()] == [10.0, 10.0, 10.0, 25.0, 25.0]


def test_filling_takes_no_look_ahead_for_each_row(spark):
    got = rel.fill_directional(quotes(spark, n=20), "symbol", "price", ["ts", "partition", "offset"])
    assert "unboundedfollowing" not in got._jdf.queryExecution().optimizedPlan().toString().lower()


def test_fill_with_null_times_and_repeated_rows(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [("S", None, 1.0), ("S", early, None), ("S", early, None), ("S", late, 2.0), ("S", late, 2.0), (None, early, None), ("T", None, None)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, price double")
    got = rel.fill_directional(df, "symbol", "price", ["ts"]).collect()
    found = sorted(((r.symbol, r.ts, r.price_ffill, r.price_bfill) for r in got), key=str)
    assert found == sorted([("S", None, 1.0, 1.0), *[("S", early, 1.0, 2.0)] * 2, *[("S", late, 2.0, 2.0)] * 2, (None, early, None, None), ("T", None, None, None)], key=str)
    empty = rel.fill_directional(df.limit(0), "symbol", "price", ["ts"])
    assert sorted(empty.columns) == ["price", "price_bfill", "price_ffill", "symbol", "ts"] and empty.count() == 0


def test_many_rows_get_each_number_once_beside_other_columns(spark):
    n = 3_000_000
    df = spark.range(n).select(F.xxhash64("id").alias("key"), F.concat(F.lit("row "), F.col("id")).alias("other"))
    got = rel.number_rows(df, ["key"]).agg(F.countDistinct("row_no"), F.min("row_no"), F.max("row_no")).first()
    assert tuple(got) == (n, 1, n)


def test_number_rows_is_a_permutation_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 2, 3, 4]), rnd.random(), i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b double, id int")
    got = rel.number_rows(df, [F.col("a").asc_nulls_first(), "b", "id"], n_partitions=7).collect()
    assert sorted(r.row_no for r in got) == list(range(1, 1001))
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    by_id = {r.id: r.row_no for r in got}
    assert [by_id[r[2]] for r in ordered] == list(range(1, 1001))


def test_exact_quantiles_match_numpy_linear(spark):
    rnd = np.random.default_rng(1)
    vals = list(rnd.normal(size=301)) + [None] * 9
    groups = ["a"] * 200 + ["b"] * 110
    df = spark.createDataFrame(list(zip(groups, [None if v is None else float(v) for v in vals])), "g string, v double")
    got = {(r.g, r.p): r.q for r in rel.exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in ["a", "b"]:
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None])
        for p in [0.25, 0.5, 0.75]:
            assert abs(got[(g, p)] - np.quantile(xs, p)) < 1e-12


def test_first_per_key_null_scores_lose(spark):
    rows = [("z", None, 1), ("z", 2.0, 2), ("z", 2.0, 0), (None, None, 5)]
    df = spark.createDataFrame(rows, "k string, tip double, id int")
    got = {r.k: (r.tip, r.id) for r in rel.first_per_key(df, ["k"], ["tip"], descending=("tip",)).collect()}
    assert got == {"z": (2.0, 0), None: (None, 5)}


def test_one_key_within_an_hour_is_scanned_by_several_tasks(spark):
    """Made-up prices of one symbol: a change every third quote, and gaps between."""
    df = spark.range(40_000).selectExpr(
        "'HOT' symbol", "timestamp_seconds(1759276800) + make_dt_interval(0, 0, 0, id * 0.05) ts", "0 partition", "id offset",
        "if(id % 3 = 0, cast(id as double), null) price")
    order = ["ts", "partition", "offset"]
    cut = rel.in_ranges(df, "symbol", order).groupBy("_bucket").count().collect()
    assert len(cut) >= 4 and max(r["count"] for r in cut) < 20_000
    filled = rel.fill_directional(df, "symbol", "price", order)
    assert filled.where("price_ffill != offset - offset % 3 or price_ffill is null").count() == 0
    assert filled.where("not price_bfill <=> if(offset > 39999, null, cast(ceil(offset / 3) * 3 as double))").count() == 0
    assert rel.changes_only(df, "symbol", "price", order).where("offset % 3 = 2").count() == 0


def test_list_agg_capped_and_profiles(spark):
    rows = [("A", "b"), ("A", "a"), ("A", None), ("A", "c"), (None, "x"), ("E", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: (r._joined, r._count) for r in rel.list_agg_capped(df, ["g"], "v", ", ", 2).collect()}
    assert got["A"] == ("a, b", 3) and got[None] == ("x", 1)
    prof = {r.column_name: (r.rows, r.non_null, r.nulls) for r in rel.null_profile(df).collect()}
    assert prof == {"g": (6, 5, 1), "v": (6, 4, 2)}


def test_pivot_rejects_duplicate_cells_and_project_defaults(spark):
    import pytest
    long = spark.createDataFrame([("Oslo", "jan", 1), ("Oslo", "feb", 2), ("Rome", "jan", 9)], "city string, month string, t int")
    wide = {r.city: (r.jan, r.feb) for r in rel.pivot(long, "city", "month", "t", ["jan", "feb"]).collect()}
    assert wide == {"Oslo": (1, 2), "Rome": (9, None)}
    with pytest.raises(rel.DuplicateCellError):
        rel.pivot(long.unionByName(long.limit(1)), "city", "month", "t")
    p = rel.project(long, ["city", "brand"], rename={"city": "town"}, default="N/A").collect()[0]
    assert (p.town, p.brand) == ("Oslo", "N/A")


def test_casts_strict_safe_and_elements(spark):
    from lakegate.functions import casts
    df = spark.createDataFrame([("1", ["1.5", "x"], True), ("y", None, None)], "a string, arr array<string>, b boolean")
    out = casts.cast_columns(df, {"a": "int", "arr": "array<double>"}, safe=True).collect()
    assert (out[0].a, out[0].arr, out[1].a, out[1].arr) == (1, [1.5, None], None, None)
    assert [r.t for r in df.select(casts.bool_to_text(F.col("b")).alias("t")).collect()] == ["true", None]


def test_copy_numbers_are_a_permutation_per_group(spark):
    rows = [("k", 1, "v")] * 50 + [("k", 2, "w")] * 3 + [(None, 1, "z")] * 2
    df = spark.createDataFrame(rows, "t string, o int, value string").repartition(7)
    got = rel.copy_numbers(df, ["t", "o"], "value").collect()
    groups = {}
    for r in got:
        groups.setdefault((r.t, r.o), []).append(r.copy_no)
    assert {k: sorted(v) for k, v in groups.items()} == {("k", 1): list(range(1, 51)), ("k", 2): [1, 2, 3],
                                                         (None, 1): [1, 2]}
