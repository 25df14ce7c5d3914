"""Planning profiles on small weekly tables built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from table_checks import data_dir
from weekcast.operators import profiles

SALES_COLUMNS = "SEMANA date, cd_mode_come string, cd_cia string, cd_uneg_cont string, " \
                "cd_marca string, cd_line_vehi string, VENTAS bigint"


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES_COLUMNS)


def test_seasonality_index_against_hand_totals(spark):
    # Model A: ISO week 2 in 2020 (two code combinations, 1 + 1) and 2021 (6), ISO week 53 of 2020 (1).
    # Model B sells in one week only, so its index there is 1.
    w2_2020, w2_2021, w53_2020 = dt.date(2020, 1, 6), dt.date(2021, 1, 11), dt.date(2020, 12, 28)
    assert [d.isocalendar()[1] for d in (w2_2020, w2_2021, w53_2020)] == [2, 2, 53]
    rows = [
        (w2_2020, "A", "c1", "u1", "m1", "l1", 1),
        (w2_2020, "A", "c1", "u2", "m1", "l1", 1),
        (w2_2021, "A", "c1", "u1", "m1", "l1", 6),
        (w53_2020, "A", "c1", "u1", "m1", "l1", 1),
        (w2_2021, "B", "c1", "u1", "m2", "l2", 5),
    ]
    got = {(r["cd_mode_come"], r["Semana_del_Anio"]): r for r in
           profiles.sales_seasonality(_sales(spark, rows)).collect()}
    assert set(got) == {("A", 2), ("A", 53), ("B", 2)}
    # A's weekly totals are 2, 6 and 1: mean 3 over its three sold weeks.
    assert got[("A", 2)]["n_weeks"] == 2 and got[("A", 2)]["mean_orders"] == pytest.approx(4.0)
    assert got[("A", 2)]["seasonal_index"] == pytest.approx(4.0 / 3.0)
    assert got[("A", 53)]["seasonal_index"] == pytest.approx(1.0 / 3.0)
    assert got[("B", 2)]["seasonal_index"] == pytest.approx(1.0)


def test_seasonality_indexes_average_to_one_per_model(spark):
    """Weighted by weeks, each model's indexes average to exactly 1."""
    start = dt.date(2019, 1, 7)
    rows = [(start + dt.timedelta(days=7 * i), m, "c", "u", "b", "l", (i * 7 + len(m)) % 11 + 1)
            for m in ("X", "YY") for i in range(120)]
    out = profiles.sales_seasonality(_sales(spark, rows)).collect()
    for m in ("X", "YY"):
        mine = [r for r in out if r["cd_mode_come"] == m]
        weeks = sum(r["n_weeks"] for r in mine)
        assert weeks == 120
        assert sum(r["seasonal_index"] * r["n_weeks"] for r in mine) / weeks == pytest.approx(1.0)


def test_price_effect_outside_the_order_history_is_unknown(spark):
    """Made-up sales and lists: only the middle change has four known weeks on both sides."""
    import datetime as dt
    monday = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([(monday + dt.timedelta(weeks=k), "M", "C", "U", "B", "L", 2) for k in range(12)],
                                  "SEMANA date, cd_mode_come string, cd_cia string, cd_uneg_cont string, cd_marca string, cd_line_vehi string, VENTAS bigint")
    days = [(dt.datetime(2023, 12, 20), 1.0), (dt.datetime(2024, 1, 3), 2.0), (dt.datetime(2024, 1, 31), 3.0), (dt.datetime(2024, 3, 13), 4.0)]
    prices = spark.createDataFrame([(t, "M", p) for t, p in days], "fe_grab_list timestamp_ntz, cd_mode_come string, vl_lista double")
    got = {r["new_price"]: (r["orders_before"], r["orders_after"]) for r in profiles.price_change_effect(sales, prices).collect()}
    assert got == {2.0: (None, 8), 3.0: (8, 8), 4.0: (8, None)}


def test_lag_coverage_counts_rows_without_history(spark):
    from weekcast import jobs
    from weekcast.plans import features as FP
    base = data_dir("sf0.001")
    got = jobs.lag_coverage(spark, base).toPandas()
    features = FP.features_from(spark, base).toPandas()
    lags = [c for c in features.columns if c.startswith("VENTAS_") and c != "VENTAS_0"]
    assert len(got) and len(features) == len(jobs.weekly_sales(spark, base).toPandas())
    none = int((features[lags] == 0).all(axis=1).sum())
    counts = [c for c in got.columns if got[c].dtype.kind == "i"]
    sales = got[(got == "VENTAS").any(axis=1)]
    assert none in {int(sales[c].sum()) for c in counts}


def test_stored_weekly_sales_are_in_order(spark, tmp_path):
    from weekcast import jobs
    stored = jobs.weekly_sales(spark, data_dir("sf0.001"), str(tmp_path / "sales"))
    files = sorted(f for f in os.listdir(tmp_path / "sales") if f.endswith(".parquet"))
    rows = [(r["SEMANA"], r["cd_mode_come"]) for f in files for r in spark.read.parquet(str(tmp_path / "sales" / f)).collect()]
    assert rows == sorted(rows) and len(rows) == stored.count()
