"""Laws tying the lag pairs, the wide lag table and the long lag table together."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from weekcast.operators import lags as L
from weekcast.plans import features as FP
from weekcast.sources import tables as T


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def panel(spark, request):
    return FP.panel_from(spark, data_dir(request.param)).persist()


def test_window_lags_equal_pair_averages(panel):
    """The range-window lags equal the mean over lag pairs, cell by cell."""
    pairs = L.lag_pairs(panel)
    from_pairs = pairs.groupBy(T.WEEK, T.MODEL, "distancia").agg(
        *[F.avg(m).alias(m) for m in L.MEASURES])
    wide = L.calendar_lags(L.weekly_means(panel)).drop("_combos")
    long = wide.select(T.WEEK, T.MODEL, F.explode(F.array(*[
        F.struct(F.lit(m).alias("m"), F.lit(k).alias("k"), F.col(f"{m}_{k}").alias("v"))
        for m in L.MEASURES for k in range(L.FEATURE_LAGS[m][0], L.FEATURE_LAGS[m][1] + 1)])).alias("c"))
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in long.select(T.WEEK, T.MODEL, "c.m", "c.k", "c.v").collect()}
    want = {}
    for r in from_pairs.collect():
        for m in L.MEASURES:
            lo, hi = L.FEATURE_LAGS[m]
            if lo <= r["distancia"] <= hi:
                want[(r[T.WEEK], r[T.MODEL], m, r["distancia"])] = float(r[m])
    for key, value in got.items():
        assert value == pytest.approx(want.get(key, 0.0)), key
    assert set(want) <= set(got)


def test_pairs_of_one_week_are_n_squared(spark):
    rows = [(dt.date(2023, 1, 2), "A", "C", "U", "M", "L", 1, 0, 0.0, 0.0)] * 3
    panel = spark.createDataFrame(rows, "SEMANA date, cd_mode_come string, cd_cia string, cd_uneg_cont string, "
                                  "cd_marca string, cd_line_vehi string, VENTAS long, COTIZACIONES long, "
                                  "TASA_CONSUMO double, DISPONIBLES double")
    assert L.lag_pairs(panel).count() == 9


def test_long_lags_pivot_back_to_wide(panel):
    means = L.weekly_means(panel)
    long = L.long_lags(means)
    assert long.where(F.col("value") == 0).count() == 0
    wide = L.calendar_lags(means).drop("_combos")
    cells = {(r[0], r[1], r[2], r[3]): r[4] for r in long.collect()}
    for r in wide.collect():
        for m in L.MEASURES:
            lo, hi = L.FEATURE_LAGS[m]
            for k in range(lo, hi + 1):
                assert r[f"{m}_{k}"] == pytest.approx(cells.get((r[T.WEEK], r[T.MODEL], m, k), 0.0))


def test_features_survive_repartitioning(spark):
    base = data_dir("sf0.001")
    a = FP.features_from(spark, base)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = FP.features_from(spark, base)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_row_ids_are_stable_and_distinct(spark):
    base = data_dir("sf0.001")
    ids = FP.row_ids(FP.features_from(spark, base).select(*T.SALES_KEYS))
    n = ids.count()
    assert ids.select("row_id").distinct().count() == n
    again = FP.row_ids(FP.features_from(spark, base).select(*T.SALES_KEYS).repartition(5))
    assert ids.exceptAll(again).count() == 0


def test_lags_as_known_look_back_without_a_join(spark):
    """Joining copies of every week for its 52 lags would shuffle the table 52 times over."""
    from weekcast.operators import demand
    plan = demand.sales_lags_as_known(spark.createDataFrame([], T.ORDERS_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan
