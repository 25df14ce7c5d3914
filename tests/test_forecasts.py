"""Regressions from sums of products, and the planning forecasts built on them."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from weekcast import jobs
from weekcast.plans import drift
from weekcast.plans import features as FP
from weekcast.plans import forecasts
from weekcast.sources.tables import SALES_KEYS


@pytest.fixture(scope="module")
def features(spark):
    path = tempfile.mkdtemp(prefix="weekcast-features-")
    FP.features_from(spark, data_dir("sf0.001")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def made_up_rows(spark, n=400):
    """Made-up feature rows whose target depends on two numbers, a code and the vehicle model."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        a, b, model, line = rng.random() * 9, rng.gauss(0, 3), f"M{rng.randint(0, 9)}", rng.choice(["SUV", "SED"])
        y = 2 * a - b + (3 if line == "SUV" else 0) + int(model[1:]) + rng.random()
        rows.append((str(i % 4), model, "001", "VN", "B", line, a, b, y))
    return spark.createDataFrame(rows, "part string, cd_mode_come string, cd_cia string, cd_uneg_cont string, cd_marca string, "
                                 "cd_line_vehi string, a double, b double, VENTAS_0 double")


def test_lag_signal_is_the_plain_correlation(spark, features):
    found = {(r["measure"], r["lag"]): r["correlation"] for r in forecasts.lag_signal(features).collect()}
    table = features.toPandas()
    assert len(found) == 206
    for (measure, lag), got in found.items():
        x = table[f"{measure}_{lag}"]
        assert (got is None) if x.nunique() < 2 else got == pytest.approx(np.corrcoef(x, table["VENTAS_0"])[0, 1], abs=1e-9)


def test_drift_has_every_lag_of_every_history_even_without_rows(spark, features):
    pruned = FP.prune_features(features)
    found = drift.predictor_drift(pruned).toPandas()
    assert len(found) == 5 * 86 and not found.isna().any().any() and found["drift"].between(0, 1).all()
    assert (found.groupby(["measure", "lag"])["mean_test"].nunique() == 1).all()
    untested = drift.predictor_drift(pruned.where("SEMANA < '2024-11-01'")).toPandas()
    assert untested["drift"].isna().all() and untested["mean_test"].isna().all() and untested["mean_train"].notna().all()
    assert drift.predictor_drift(pruned.limit(0)).where("coalesce(mean_train, mean_test, drift) is null").count() == 430


def test_ranges_hold_the_holdout_and_cover_every_row(spark, features):
    found = forecasts.forecast_ranges(FP.prune_features(features)).toPandas()
    assert not found.isna().any().any()
    assert (found["low"] <= found["prediction_label"]).all() and (found["prediction_label"] <= found["high"]).all()
    assert not found.duplicated(["historia", *SALES_KEYS]).any()
    held = found[(found["role"] == "holdout") & (found["historia"] == 5)]
    assert 0.85 <= held["VENTAS_0"].between(held["low"], held["high"]).mean() <= 0.97


def test_variable_sets(spark, features):
    found = forecasts.variable_set_comparison(features).toPandas()
    sizes = {"all_lags": 214, "short_lags": 94, "no_quotes": 82, "no_stock": 82, "no_rates": 84, "sales_only": 60}
    assert dict(zip(found["variable_set"], found["n_predictors"])) == sizes
    assert len(found) == 30 and found["n_test"].nunique() == 1


def test_coming_weeks_use_nothing_later_and_beat_the_mean(spark):
    """Sales are cut off at an earlier week; changed quotes, stock and rates after it must not matter."""
    panel = FP.panel_from(spark, data_dir("sf0.01"))
    cut = dt.date(2025, 3, 31)
    early = panel.where(F.col("SEMANA") <= F.lit(cut))
    path = tempfile.mkdtemp(prefix="weekcast-coming-")
    found = forecasts.coming_weeks(early, f"{path}/a").toPandas()
    assert sorted(found["weeks_ahead"].unique()) == list(range(1, 13))
    assert found["SEMANA"].min() == cut + dt.timedelta(weeks=1) and found["prediction_label"].notna().all()
    assert os.path.exists(f"{path}/a/models")
    sold = panel.groupBy("SEMANA", "cd_mode_come").agg(F.avg("VENTAS").alias("actual")).toPandas()
    scored = found.merge(sold, on=["SEMANA", "cd_mode_come"])
    usual = early.where(F.col("SEMANA") > F.lit(cut - dt.timedelta(weeks=52))).agg(F.avg("VENTAS")).first()[0]
    assert (scored["prediction_label"] - scored["actual"]).abs().mean() < (usual - scored["actual"]).abs().mean()


def test_coming_weeks_of_an_empty_panel(spark):
    panel = FP.panel_from(spark, data_dir("sf0.001")).where("false")
    assert forecasts.coming_weeks(panel, tempfile.mkdtemp(prefix="weekcast-coming-")).count() == 0
