"""Approximate summaries against exact counts on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from weekcast import jobs
from weekcast.functions.dates import week_of
from weekcast.sources import tables as T


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def _within(est, true):
    return abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_distinct_sellers(spark, base):
    est = jobs.approx_distinct_sellers(spark, base)
    exact = (T.read_quotes(spark, base).where(F.col("cd_mode_come").isNotNull())
             .groupBy(week_of("fe_grab_pros").alias("SEMANA"), "cd_mode_come")
             .agg(F.count_distinct("cd_cope").alias("t"), F.count(F.lit(1)).alias("n")))
    rows = est.join(exact, ["SEMANA", "cd_mode_come"], "full_outer").collect()
    assert all(r["sellers"] is not None and r["t"] is not None for r in rows)
    assert all(_within(r["sellers"], r["t"]) and r["n_quotes"] == r["n"] for r in rows)


def test_models_per_week(spark, base):
    est = {r["SEMANA"]: r for r in jobs.approx_models_per_week(spark, base).collect()}
    o = T.read_orders(spark, base).where(F.col("cd_mode_come").isNotNull() & F.col("fe_pedi_cli").isNotNull())
    q = T.read_quotes(spark, base).where(F.col("cd_mode_come").isNotNull())
    eo = {r[0]: r[1] for r in o.groupBy(week_of("fe_pedi_cli")).agg(F.count_distinct("cd_mode_come")).collect()}
    eq = {r[0]: r[1] for r in q.groupBy(week_of("fe_grab_pros")).agg(F.count_distinct("cd_mode_come")).collect()}
    assert set(est) == set(eo) | set(eq)
    for w, r in est.items():
        assert _within(r["ordered_models"], eo.get(w, 0)) and _within(r["quoted_models"], eq.get(w, 0))


def test_weekly_sales_quantiles_rank_error(spark, base):
    est = {r["cd_mode_come"]: r for r in jobs.approx_weekly_sales_quantiles(spark, base).collect()}
    from weekcast.operators.weekly import weekly_sales
    totals = weekly_sales(T.read_orders(spark, base)).groupBy("SEMANA", "cd_mode_come").agg(F.sum("VENTAS").alias("v"))
    series = {}
    for r in totals.collect():
        series.setdefault(r["cd_mode_come"], []).append(r["v"])
    assert set(series) == set(est)
    for m, values in series.items():
        values.sort()
        n = len(values)
        assert est[m]["n_weeks"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est[m][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (m, col)


def test_heavy_models(spark, base):
    got = {r["cd_mode_come"]: r for r in jobs.heavy_models(spark, base).collect()}
    counts = {r[0]: r[1] for r in T.read_orders(spark, base).where(F.col("cd_mode_come").isNotNull())
              .groupBy("cd_mode_come").count().collect()}
    n = sum(counts.values())
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, r in got.items():
        assert abs(r["est_rows"] - counts[m]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["est_rows"] / n)


def test_distinct_sketch_past_its_list_form(spark):
    """Groups of many distinct values, a repeated one and an all-NULL one, built here."""
    from weekcast.operators.sketches import approx_distinct
    sizes = {"a": 50_000, "b": 3_000, "c": 19}
    parts = [spark.range(n).select(F.lit(g).alias("g"), (F.col("id") % n).cast("string").alias("v"))
             for g, n in sizes.items()]
    # Every value of group "b" appears three times; group "z" has only NULL values.
    parts.append(spark.range(3_000 * 3).select(F.lit("b").alias("g"), (F.col("id") % 3_000).cast("string").alias("v")))
    parts.append(spark.range(5).select(F.lit("z").alias("g"), F.lit(None).cast("string").alias("v")))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    got = {r["g"]: r["n"] for r in df.groupBy("g").agg(approx_distinct("v").alias("n")).collect()}
    assert got["z"] == 0
    for g, n in sizes.items():
        assert _within(got[g], n), (g, got[g], n)
