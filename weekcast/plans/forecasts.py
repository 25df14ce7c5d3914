"""Forecasts for planning, and checks of what they rest on.

All regressions here are ridge regressions solved from sums of products (see
``linear``), so a table of features is read once for the sums and once for the
predictions, however many windows, sets of variables or weeks ahead are compared.
Their settings are fixed and no test week had a part in choosing them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import as_date, date_lit, years_before
from weekcast.functions.metrics import METRICS, metric_columns
from weekcast.operators import lags as L
from weekcast.plans import evaluation as EV
from weekcast.plans.features import CALENDAR, TARGET, rows_with_lags
from weekcast.plans.linear import Design, LinearFit, Sums, predict, save_fits, solve, sums_by_group
from weekcast.sources.tables import ATTRIBUTES, MODEL, SALES_KEYS, WEEK

WEEKS_AHEAD = 12
TRAINING_YEARS = 3
BANDS = 5  # parts of the forecasts with error ranges of their own
COVERED = 0.92


def _predictors(lag_ranges: dict[str, tuple[int, int]]) -> list[str]:
    return [c for c in L.lag_columns(lag_ranges) if c != TARGET] + CALENDAR


def lag_signal(features: DataFrame) -> DataFrame:
    """Correlation of every lag with the week's sales over all feature rows; null where either never varies."""
    lags = [c for c in L.lag_columns(L.FEATURE_LAGS) if c != TARGET]
    design = Design(tuple(lags))
    sums = Sums.total(list(sums_by_group(features.withColumn("_all", F.lit("all")), "_all", design).values()), design)
    n = max(sums.n, 1)
    centre = sums.products[0] / n
    spread = sums.products / n - np.outer(centre, centre)
    varies = np.diag(spread) > 1e-12 * (1 + centre**2)
    rows = []
    for i, name in enumerate(lags, 1):
        measure, lag = name.rsplit("_", 1)
        corr = spread[i, -1] / np.sqrt(spread[i, i] * spread[-1, -1]) if varies[i] and varies[-1] else None
        rows.append((measure, int(lag), None if corr is None else float(np.clip(corr, -1, 1))))
    return features.sparkSession.createDataFrame(rows, "measure string, lag int, correlation double")


def forecast_ranges(features: DataFrame) -> DataFrame:
    """Forecasts of every window's rows and the test weeks, each with a range that held 92 % of the holdout.

    The ranges are quantiles of the holdout's errors, taken apart for small and large
    forecasts, since errors grow with sales.
    """
    split = EV.with_folds(EV.time_split(features), F.col("historia"))
    role = F.when(F.col("role") == "test", "test").when(F.col("holdout"), "holdout").otherwise("fit")
    rows = split.withColumn("role", role)
    design = Design.of(features.where(F.col(WEEK) < date_lit(EV.BASE_DATE)), _predictors(L.PRUNED_LAGS))
    sums = sums_by_group(rows.where("role = 'fit'"), "historia", design)
    fits = {str(h): [solve(sums.get(str(h), Sums.total([], design)))] for h in EV.HISTORIES}
    scored = predict(rows, "historia", fits, design, ["historia", "role", *SALES_KEYS, TARGET]).withColumn(
        "prediction_label", F.col("predictions")[0])

    error = F.col(TARGET) - F.col("prediction_label")
    held = scored.where("role = 'holdout'")
    tails = F.percentile_approx(error, [(1 - COVERED) / 2, (1 + COVERED) / 2], 10_000)
    edges = held.groupBy("historia").agg(
        F.percentile_approx("prediction_label", [i / BANDS for i in range(1, BANDS)], 10_000).alias("edges"), tails.alias("usual"))
    band = F.size(F.filter("edges", lambda edge: edge < F.col("prediction_label"))).alias("band")
    ranges = held.join(F.broadcast(edges), "historia").select("historia", band, TARGET, "prediction_label").groupBy("historia", "band").agg(
        tails.alias("errors"))
    out = scored.join(F.broadcast(edges), "historia", "left").select("*", band).join(F.broadcast(ranges), ["historia", "band"], "left")
    errors = F.coalesce("errors", "usual", F.array(F.lit(0.0), F.lit(0.0)))
    return out.select("historia", "role", *SALES_KEYS, F.col(TARGET).cast("double").alias(TARGET), "prediction_label",
                      (F.col("prediction_label") + F.least(errors[0], F.lit(0.0))).alias("low"),
                      (F.col("prediction_label") + F.greatest(errors[1], F.lit(0.0))).alias("high"))


def monthly_retraining_backtest(features: DataFrame, base: dt.date | str = EV.BASE_DATE, histories=EV.HISTORIES) -> DataFrame:
    """Accuracy of each month from ``base`` on, retrained on the years before it and trained once for ``base``.

    Sums are kept by month; as a window moves on, the new month is added and the oldest taken away.
    """
    base = as_date(base)
    rows = features.where(F.col(WEEK) >= date_lit(years_before(base, max(histories)))).withColumn("month", F.trunc(WEEK, "month"))
    design = Design.of(rows.where(F.col(WEEK) < date_lit(base)), _predictors(L.PRUNED_LAGS))
    sums = {dt.date.fromisoformat(m): s for m, s in sums_by_group(rows, "month", design).items()}
    tested = sorted(m for m in sums if m >= base)
    fits: dict[str, list[LinearFit]] = {str(m): [] for m in tested}
    trained = []
    for h in histories:
        window, start, end, once = Sums.total([], design), years_before(base, h), base, None
        window = Sums.total([s for m, s in sums.items() if start <= m < end], design)
        once = solve(window)
        has_once = window.n > 0
        for month in tested:
            new_start = years_before(month, h)
            for m, part in sums.items():
                if end <= m < month:
                    window = window + part
                if start <= m < new_start:
                    window = window - part
            start, end = new_start, month
            fits[str(month)] += [once if month == base else solve(window), once]
            trained.append((h, month, window.n, has_once))
    spark = features.sparkSession
    windows = spark.createDataFrame(trained, "historia int, month date, n_train long, has_once boolean").where("n_train > 0")
    each = F.explode(F.array(*[F.struct(F.lit(h).alias("historia"), F.col("predictions")[2 * i].alias("p"), F.col("predictions")[2 * i + 1].alias("once"))
                               for i, h in enumerate(histories)])).alias("f")
    scored = predict(rows, "month", fits, design, ["month", TARGET]).select("month", TARGET, each).select("month", TARGET, "f.*")
    accuracy = scored.groupBy("historia", "month").agg(
        F.count("*").alias("n_test"), *metric_columns(TARGET, "p"), F.avg(F.abs(F.col(TARGET) - F.col("once"))).alias("MAE_once"))
    return accuracy.join(F.broadcast(windows), ["historia", "month"]).select(
        "historia", "month", "n_train", "n_test", *METRICS, F.when(F.col("has_once"), F.col("MAE_once")).alias("MAE_once"))


def variable_sets() -> dict[str, list[str]]:
    """The numeric predictors of each set that ``variable_set_comparison`` compares."""
    short = _predictors(L.PRUNED_LAGS)

    def leave_out(*measures: str) -> list[str]:
        return [c for c in short if not c.startswith(measures)]

    return {"all_lags": _predictors(L.FEATURE_LAGS), "short_lags": short, "no_quotes": leave_out("COTIZACIONES"), "no_stock": leave_out("DISPONIBLES"),
            "no_rates": leave_out("TASA_CONSUMO"), "sales_only": leave_out("COTIZACIONES", "DISPONIBLES", "TASA_CONSUMO")}


def variable_set_comparison(features: DataFrame) -> DataFrame:
    """Test accuracy of each window with different sets of predictors, all solved from the same sums."""
    sets = variable_sets()
    rows = EV.time_split(features)
    everything = sets["all_lags"]
    design = Design.of(features.where(F.col(WEEK) < date_lit(EV.BASE_DATE)), everything)
    sums = sums_by_group(rows.where("role = 'train'"), "historia", design)
    fits = {h: [solve(s, keep=design.without(*set(everything) - set(kept))) for kept in sets.values()] for h, s in sums.items()}
    scored = predict(rows.where("role = 'test'"), "historia", fits, design, ["historia", TARGET])
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("variable_set"), F.lit(len(kept) + 1 + len(ATTRIBUTES)).alias("n_predictors"),
                                        F.col("predictions")[i].alias("p")) for i, (name, kept) in enumerate(sets.items())])).alias("s")
    return scored.select("historia", TARGET, each).groupBy("historia", "s.variable_set", "s.n_predictors").agg(
        F.count("*").alias("n_test"), *metric_columns(TARGET, "s.p"))


def coming_weeks(panel: DataFrame, path: str) -> DataFrame:
    """Sales forecasts for the 12 weeks after the last sold week, for every code combination of the year before.

    Each week ahead has a model of its own that uses only lags known by then; all are
    solved from the same sums and stored under ``path``.
    """
    spark = panel.sparkSession
    last = panel.agg(F.max(WEEK)).first()[0]
    if last is None:
        return panel.select(WEEK, F.lit(0).alias("weeks_ahead"), MODEL, *ATTRIBUTES, F.lit(0.0).alias("prediction_label"))
    means = L.weekly_means(panel)
    coming = F.explode(F.array(*[date_lit(last + dt.timedelta(weeks=a)) for a in range(1, WEEKS_AHEAD + 1)])).alias(WEEK)
    recent = panel.where(F.col(WEEK) > date_lit(last - dt.timedelta(weeks=52))).groupBy(MODEL).agg(F.collect_set(F.struct(*ATTRIBUTES)).alias("_combos"))
    future = recent.select(coming, MODEL, *[F.lit(None).cast("double").alias(m) for m in L.MEASURES], "_combos")
    # Older weeks only serve as history of the rows that are fitted.
    first = years_before(last, TRAINING_YEARS)
    used = means.where(F.col(WEEK) >= date_lit(first - dt.timedelta(weeks=L.MAX_LAG)))
    rows = rows_with_lags(used.unionByName(future), L.PRUNED_LAGS).where(F.col(WEEK) >= date_lit(first)).withColumn(
        "weeks_ahead", F.greatest(F.lit(0), (F.datediff(WEEK, date_lit(last)) / 7).cast("int")))
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")

    known = rows.where("weeks_ahead = 0")
    design = Design.of(known, _predictors(L.PRUNED_LAGS))
    sums = Sums.total(list(sums_by_group(known, "weeks_ahead", design).values()), design)
    lag_of = {c: int(c.rsplit("_", 1)[1]) for c in design.numeric if c not in CALENDAR}
    fits = {str(a): solve(sums, keep=design.without(*[c for c, lag in lag_of.items() if lag < a])) for a in range(1, WEEKS_AHEAD + 1)}
    save_fits(spark, fits, design, f"{path}/models")
    scored = predict(rows, "weeks_ahead", {a: [fit] for a, fit in fits.items()}, design, [WEEK, "weeks_ahead", MODEL, *ATTRIBUTES])
    return scored.select(WEEK, "weeks_ahead", MODEL, *ATTRIBUTES, F.col("predictions")[0].alias("prediction_label"))
