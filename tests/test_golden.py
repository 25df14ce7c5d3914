"""Hand-built rows with hand-derived answers for the week, lag and as-of rules.

All rows are made up for the test.  Every sales row has unit U1, brand M1, line L1.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.functions import dates as D
from weekcast.operators import weekly as W
from weekcast.plans import features as FP
from weekcast.sources import tables as T

d = dt.datetime


@pytest.fixture(scope="module")
def inputs(spark):
    sales_rows = [
        (d(2015, 1, 1), "A", "C1", "S1"), (d(2023, 1, 2), "A", "C1", "S1"), (d(2023, 1, 8), "A", "C1", "S2"),
        (d(2023, 1, 3), "A", None, "S1"), (d(2023, 1, 3), None, "C1", "S1"), (d(2023, 1, 10), "A", "C1", "S1"),
        (d(2023, 1, 11), "A", "C2", "S1"), (d(2023, 1, 12), "A", "C2", "S1"), (d(2023, 1, 25), "A", "C1", "S1"),
        (d(2024, 1, 1), "A", "C1", "S1"), (d(2024, 1, 8), "A", "C1", "S1"), (d(2024, 12, 31), "B", "C1", "S1"),
    ]
    orders = spark.createDataFrame(
        [(i, ts, m, c, "U1", s, "M1", "L1", None, d(2025, 1, 1)) for i, (ts, m, c, s) in enumerate(sales_rows)],
        T.ORDERS_SCHEMA)
    quotes = spark.createDataFrame(
        [(i, ts, None, None, None, None, None, None, m) for i, (ts, m) in enumerate([
            (d(2023, 1, 2, 9, 30), "A"), (d(2023, 1, 8, 23, 59, 59), "A"), (d(2023, 1, 9), "A"),
            (d(2023, 1, 17, 10), "A"), (d(2023, 1, 3, 10), "Z")])], T.QUOTES_SCHEMA)
    rates = spark.createDataFrame(
        [(d(2023, 1, 6), None, None, 20.0, None, None, None), (d(2023, 1, 13), None, None, None, None, None, None),
         (d(2023, 1, 20), None, None, 22.0, None, None, None), (d(2023, 1, 27), None, None, 23.0, None, None, None)],
        T.RATES_SCHEMA)
    stock = spark.createDataFrame(
        [(d(2016, 12, 26), "A", 9.0), (d(2023, 1, 2), "A", 5.0), (d(2023, 1, 16), "A", 7.0),
         (d(2023, 1, 23), "A", 4.0)], T.STOCK_SCHEMA)
    prices = spark.createDataFrame(
        [(1, d(2023, 1, 2, 8), "A", "M1", 1.0), (2, d(2023, 1, 2, 15), "B", "M1", 2.0),
         (3, d(2023, 1, 2, 16), "A", "M1", 3.0), (4, d(2023, 1, 16, 9), "C", "M1", 4.0)], T.PRICES_SCHEMA)
    return {"orders": orders, "quotes": quotes, "rates": rates, "stock": stock, "prices": prices}


def test_feature_rows_match_hand_derived(inputs):
    fm = FP.feature_matrix(W.weekly_sales(inputs["orders"]), W.weekly_quotes(inputs["quotes"]),
                           W.weekly_rates(inputs["rates"]), W.recent_availability(inputs["stock"]))
    assert len(fm.columns) == 216
    rows = {(r["SEMANA"], r["cd_mode_come"], r["cd_cia"]): r.asDict() for r in fm.collect()}
    expected = {
        (dt.date(2023, 1, 2), "A", "C1"): ((1, 1, 1), {"VENTAS_0": 2}),
        (dt.date(2023, 1, 9), "A", "C1"): ((1, 2, 1), {"VENTAS_0": 1.5, "VENTAS_1": 2, "COTIZACIONES_1": 2,
                                                       "DISPONIBLES_1": 5}),
        (dt.date(2023, 1, 9), "A", "C2"): ((1, 2, 1), {"VENTAS_0": 1.5, "VENTAS_1": 2, "COTIZACIONES_1": 2,
                                                       "DISPONIBLES_1": 5}),
        (dt.date(2023, 1, 23), "A", "C1"): ((1, 4, 1), {"VENTAS_0": 1, "VENTAS_2": 1.5, "VENTAS_3": 2,
                                                        "COTIZACIONES_2": 1, "COTIZACIONES_3": 2,
                                                        "DISPONIBLES_3": 5, "TASA_CONSUMO_3": 20}),
        (dt.date(2024, 1, 1), "A", "C1"): ((1, 1, 1), {"VENTAS_0": 1, "VENTAS_49": 1, "VENTAS_51": 1.5,
                                                       "VENTAS_52": 2, "COTIZACIONES_51": 1, "COTIZACIONES_52": 2,
                                                       "DISPONIBLES_49": 4, "DISPONIBLES_52": 5,
                                                       "TASA_CONSUMO_49": 23, "TASA_CONSUMO_52": 20}),
        (dt.date(2024, 1, 8), "A", "C1"): ((1, 2, 1), {"VENTAS_0": 1, "VENTAS_1": 1, "VENTAS_50": 1,
                                                       "VENTAS_52": 1.5, "COTIZACIONES_52": 1, "DISPONIBLES_50": 4,
                                                       "TASA_CONSUMO_50": 23}),
        (dt.date(2024, 12, 30), "B", "C1"): ((12, 1, 4), {"VENTAS_0": 1}),
    }
    assert set(rows) == set(expected)
    lag_cols = [c for c in fm.columns if c.split("_")[-1].isdigit()]
    for key, ((mes, semana, trimestre), nonzero) in expected.items():
        row = rows[key]
        assert (row["Mes"], row["Semana_del_Anio"], row["Trimestre"]) == (mes, semana, trimestre)
        got = {c: row[c] for c in lag_cols if row[c] != 0}
        assert got == pytest.approx(nonzero), key


def test_week_rules(spark):
    df = spark.createDataFrame([(d(2023, 1, 4, 15, 30), d(2023, 1, 1), dt.date(2020, 12, 28), dt.date(2024, 12, 30))],
                               "t timestamp_ntz, u timestamp_ntz, a date, b date")
    r = df.select(D.week_of("t").alias("w"), D.iso_week_of("a").alias("wa"), D.iso_week_of("b").alias("wb"),
                  D.month_of("b").alias("mb"), D.quarter_of("b").alias("qb")).first()
    assert r["w"] == dt.date(2023, 1, 2)
    assert (r["wa"], r["wb"], r["mb"], r["qb"]) == (53, 1, 12, 4)
    pairs = spark.createDataFrame(
        [(d(2023, 1, 8), d(2023, 1, 1)), (d(2023, 1, 7, 23), d(2023, 1, 1)), (d(2023, 1, 1), d(2023, 1, 1, 1)),
         (d(2023, 1, 1), d(2023, 1, 7, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in pairs.select(D.week_distance("a", "b")).collect()] == [1, 0, 0, -1]
    assert D.years_before("2024-11-01", 5) == dt.date(2019, 11, 1)
    assert D.years_before("2024-02-29", 1) == dt.date(2023, 2, 28)


def test_rate_sheet_needs_seven_columns(spark):
    six = spark.createDataFrame([(d(2023, 1, 6), 1.0, 2.0, 3.0, 4.0, 5.0)], "a timestamp_ntz, b double, c double, "
                                "e double, f double, g double")
    with pytest.raises(ValueError):
        W.weekly_rates(six)
    eight = six.withColumn("h", F.lit(1.0)).withColumn("i", F.lit(2.0))
    with pytest.raises(ValueError):
        W.weekly_rates(eight)


def test_rates_in_one_week_average_and_nan_is_missing(spark):
    sheet = spark.createDataFrame(
        [(d(2023, 1, 6), None, None, 20.0, None, None, None), (d(2023, 1, 3), None, None, 22.0, None, None, None),
         (d(2023, 1, 10), None, None, float("nan"), None, None, None)], T.RATES_SCHEMA)
    assert W.weekly_rates(sheet).count() == 2
    rows = W.weekly_rate_mean(sheet).collect()
    assert [(r["SEMANA"], r["TASA_CONSUMO"], r["n_obs"]) for r in rows] == [(dt.date(2023, 1, 2), 21.0, 2)]


def test_stock_null_counts_as_zero_before_averaging(spark):
    stock = spark.createDataFrame([(d(2023, 1, 2), "A", 4.0), (d(2023, 1, 2), "A", None),
                                   (d(2023, 1, 3), "A", 100.0), (d(2023, 1, 9, 8), "A", 50.0)], T.STOCK_SCHEMA)
    rows = W.stock_by_week(stock).collect()
    assert [(r["SEMANA"], r["n_rows"], r["disponibles"]) for r in rows] == [(dt.date(2023, 1, 2), 2, 2.0)]
