"""Splits, folds, metrics and the training experiment on small made-up data."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from weekcast.plans import evaluation as EV
from weekcast.plans import features as FP
from weekcast.sources.tables import SALES_KEYS


def test_accuracy_by_model_horizon_matches_brute_force(spark):
    """Made-up predictions, with a zero actual, a NULL-free constant series and a one-row model."""
    rng = random.Random(5)
    rows = [(h, f"M{m}", float(rng.randint(0, 6)), rng.random() * 6) for h in (1, 2) for m in range(4)
            for _ in range(rng.randint(1, 9))]
    rows += [(3, "C", 2.0, 1.0), (3, "C", 2.0, 3.0), (3, "ONE", 0.0, 0.5)]
    preds = spark.createDataFrame(rows, "historia int, cd_mode_come string, VENTAS_0 double, prediction_label double")
    got = {(r["historia"], r["cd_mode_come"]): r for r in EV.accuracy_by_model_horizon(preds).collect()}
    groups: dict = {}
    for h, m, y, p in rows:
        groups.setdefault((h, m), []).append((y, p))
    assert set(got) == set(groups)
    for key, pairs in groups.items():
        n = len(pairs)
        ys = [y for y, _ in pairs]
        mse = sum((y - p) ** 2 for y, p in pairs) / n
        mean_y = sum(ys) / n
        var = sum((y - mean_y) ** 2 for y in ys) / n
        nz = [abs(y - p) / abs(y) for y, p in pairs if y != 0]
        r = got[key]
        assert r["n"] == n
        assert r["MAE"] == pytest.approx(sum(abs(y - p) for y, p in pairs) / n)
        assert r["MSE"] == pytest.approx(mse)
        assert r["RMSE"] == pytest.approx(mse ** 0.5)
        assert (r["R2"] is None) if var == 0 else r["R2"] == pytest.approx(1 - mse / var)
        assert (r["MAPE"] is None) if not nz else r["MAPE"] == pytest.approx(sum(nz) / len(nz))
        assert r["bias"] == pytest.approx(sum(p - y for y, p in pairs) / n)
        assert r["total_actual"] == pytest.approx(sum(ys))


def test_time_split_membership(spark):
    weeks = [dt.date(2023, 10, 30), dt.date(2023, 11, 6), dt.date(2024, 10, 28), dt.date(2024, 11, 4)]
    df = spark.createDataFrame([(w, "A", "C", "U", "M", "L") for w in weeks],
                               "SEMANA date, cd_mode_come string, cd_cia string, cd_uneg_cont string, "
                               "cd_marca string, cd_line_vehi string")
    out = {(r["SEMANA"], r["role"]) for r in EV.time_split(df, histories=(1,)).collect()}
    assert out == {(weeks[1], "train"), (weeks[2], "train"), (weeks[3], "test")}
    laws = EV.time_split(df)
    train = {h: {r["SEMANA"] for r in laws.where((F.col("historia") == h) & (F.col("role") == "train")).collect()}
             for h in EV.HISTORIES}
    assert all(train[h] <= train[h + 1] for h in EV.HISTORIES[:-1])


def test_folds_are_deterministic_and_balanced(spark):
    rows = [(dt.date(2020, 1, 6) + dt.timedelta(days=7 * (i % 200)), f"M{i % 37}", f"C{i % 3}", "U", "B", "L")
            for i in range(6000)]
    df = spark.createDataFrame(rows, "SEMANA date, cd_mode_come string, cd_cia string, cd_uneg_cont string, "
                               "cd_marca string, cd_line_vehi string").distinct()
    a = EV.with_folds(df, 3).collect()
    b = EV.with_folds(df.repartition(7).orderBy(F.rand(1)), 3).collect()
    key = lambda r: tuple(r[c] for c in SALES_KEYS)
    assert {key(r): (r["holdout"], r["fold"]) for r in a} == {key(r): (r["holdout"], r["fold"]) for r in b}
    n = len(a)
    hold = sum(r["holdout"] for r in a)
    assert abs(hold / n - 0.30) <= 0.02
    rest = [r for r in a if not r["holdout"]]
    for f in range(1, 11):
        assert abs(sum(r["fold"] == f for r in rest) / len(rest) - 0.10) <= 0.02
    assert all(r["fold"] is None for r in a if r["holdout"])


def _planted(spark, n_weeks=160, models=12):
    """Made-up pruned feature rows where this week's sales follow last week's closely."""
    rng = random.Random(11)
    cols = FP.PRUNED_COLUMNS
    rows = []
    start = dt.date(2022, 1, 3)
    for w in range(n_weeks):
        week = start + dt.timedelta(days=7 * w)
        for m in range(models):
            lag1 = float(rng.randint(1, 30))
            row = {c: 0.0 for c in cols}
            row.update({"SEMANA": week, "cd_mode_come": f"M{m}" if w < n_weeks - 10 or m else "NEW",
                        "cd_cia": "001", "cd_uneg_cont": "VN", "cd_marca": f"B{m % 3}", "cd_line_vehi": "SUV",
                        "VENTAS_1": lag1, "VENTAS_0": 2.0 * lag1 + rng.random() * 0.1,
                        "Mes": week.month, "Semana_del_Anio": week.isocalendar()[1],
                        "Trimestre": (week.month - 1) // 3 + 1})
            rows.append(tuple(row[c] for c in cols))
    schema = ", ".join(f"{c} {'date' if c == 'SEMANA' else 'string' if c.startswith('cd_') else 'int' if c in FP.CALENDAR else 'double'}"
                       for c in cols)
    return spark.createDataFrame(rows, schema)


def test_prepare_features_has_fixed_width(spark):
    from weekcast import jobs
    out = jobs.prepare_features(spark, data_dir("sf0.001"))
    widths = {len(r["features"]) for r in out.where("historia = 2").select("features").collect()}
    assert len(widths) == 1
    assert {r["role"] for r in out.select("role").distinct().collect()} <= {"train", "holdout", "test"}

def _binned(spark, n=3000, predictors=6, folds=3):
    """Made-up binned rows of one history: (historia, fold, label, draw, bins), the last bins being mean sales by fold left out."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        bins = [rng.randrange(32) for _ in range(predictors)] + [rng.randrange(32)] * (folds + 1)
        rows.append((1, i % folds + 1, float(bins[0] > 9) * bins[1] + 3.0 * (bins[2] > 20) + rng.random(), i * 7919, bytearray(bins)))
    return spark.createDataFrame(rows, "historia int, fold int, label double, draw long, bins binary").repartition(3), rows
