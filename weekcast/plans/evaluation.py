"""History windows, seeded folds and accuracy tables.

Training for history h uses feature rows with SEMANA in [base - h years, base);
the test period is SEMANA >= base and is the same for every h.  Windows are
attached by expanding each row into the windows it belongs to, with no join.
Holdout and fold membership is a seeded hash of the window and the row's key,
so it does not change with partitioning, row order or reruns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.functions.dates import as_date, date_lit, years_before
from weekcast.functions.metrics import METRICS, metric_columns, metrics_sql
from weekcast.plans.features import FEATURE_MATRIX_SQL
from weekcast.sources.tables import MODEL, SALES_KEYS, WEEK

BASE_DATE = dt.date(2024, 11, 1)
HISTORIES = (1, 2, 3, 4, 5)
SEED = 123
N_FOLDS = 10
HOLDOUT_SHARE = 0.30
_HASH_SCALE = 1 << 30


def window_starts(base: dt.date | str = BASE_DATE, histories=HISTORIES) -> dict[int, dt.date]:
    base = as_date(base)
    return {h: years_before(base, h) for h in histories}


def time_split(features: DataFrame, base: dt.date | str = BASE_DATE, histories=HISTORIES) -> DataFrame:
    """One row per (history, feature row) with role 'train' or 'test'; other rows are absent."""
    base = as_date(base)
    starts = window_starts(base, histories)
    windows = F.array(*[F.struct(F.lit(h).alias("historia"), date_lit(s).alias("_start"))
                        for h, s in starts.items()])
    rows = features.select("*", F.explode(windows).alias("_w"))
    role = (F.when(F.col(WEEK) >= date_lit(base), F.lit("test"))
            .when(F.col(WEEK) >= F.col("_w._start"), F.lit("train")))
    return (
        rows.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .withColumn("historia", F.col("_w.historia").cast("int"))
        .drop("_w")
    )


def training_rows(features: DataFrame, historia: int, base: dt.date | str = BASE_DATE) -> DataFrame:
    base = as_date(base)
    start = years_before(base, historia)
    return features.where((F.col(WEEK) >= date_lit(start)) & (F.col(WEEK) < date_lit(base)))


def test_rows(features: DataFrame, base: dt.date | str = BASE_DATE) -> DataFrame:
    return features.where(F.col(WEEK) >= date_lit(as_date(base)))


def _unit_hash(seed: int, historia: Column, salt: str) -> Column:
    h = F.xxhash64(F.lit(seed), historia, F.lit(salt), *[F.col(c) for c in SALES_KEYS])
    return F.pmod(h, F.lit(_HASH_SCALE)) / F.lit(float(_HASH_SCALE))


def with_folds(rows: DataFrame, historia: int | Column, seed: int = SEED, n_folds: int = N_FOLDS,
               holdout_share: float = HOLDOUT_SHARE) -> DataFrame:
    """Add ``holdout`` (about ``holdout_share`` of rows) and ``fold`` 1..n_folds (NULL for holdout)."""
    h = F.lit(historia) if isinstance(historia, int) else historia
    holdout = _unit_hash(seed, h, "holdout") < F.lit(holdout_share)
    fold = (F.floor(_unit_hash(seed, h, "fold") * n_folds) + 1).cast("int")
    return rows.withColumn("holdout", holdout).withColumn("fold", F.when(~holdout, fold))


def assign_folds(features: DataFrame, base: dt.date | str = BASE_DATE, histories=HISTORIES,
                 seed: int = SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Holdout and fold of every training row of every history window."""
    train = time_split(features.select(*SALES_KEYS), base, histories).where(F.col("role") == "train")
    return with_folds(train, F.col("historia"), seed, n_folds).select(
        "historia", *SALES_KEYS, "holdout", "fold")


def score_table(scored: DataFrame, group: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """The six metrics per group of a (y, p) table."""
    return scored.groupBy(*group).agg(*metric_columns(y, p))


def summarize_folds(per_fold: DataFrame, group: list[str]) -> DataFrame:
    """Per-fold metric rows plus 'Mean' and 'Std' (population) rows per group; fold as text."""
    folds = per_fold.select(*group, F.col("fold").cast("string").alias("fold"), *METRICS)
    mean = per_fold.groupBy(*group).agg(*[F.avg(m).alias(m) for m in METRICS]).select(
        *group, F.lit("Mean").alias("fold"), *METRICS)
    std = per_fold.groupBy(*group).agg(*[F.stddev_pop(m).alias(m) for m in METRICS]).select(
        *group, F.lit("Std").alias("fold"), *METRICS)
    return folds.unionByName(mean).unionByName(std)


def regression_metrics(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Row count and the six metrics of a stored set of predictions."""
    return scored.agg(F.count(F.lit(1)).alias("n"), *metric_columns(y, p))


def baseline_mean_model(features: DataFrame, base: dt.date | str = BASE_DATE, histories=HISTORIES) -> DataFrame:
    """Score the test weeks with each window's mean weekly sales."""
    split = time_split(features.select(WEEK, "VENTAS_0"), base, histories)
    means = split.where(F.col("role") == "train").groupBy("historia").agg(
        F.avg("VENTAS_0").alias("prediction"))
    tests = split.where(F.col("role") == "test")
    scored = tests.join(F.broadcast(means), "historia")
    return scored.groupBy("historia").agg(
        F.count(F.lit(1)).alias("n_test"), F.first("prediction").alias("prediction"),
        *metric_columns("VENTAS_0", "prediction"))


def attach_predictions(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Stored predictions beside the actual weekly sales, matched on the six key columns."""
    actual = features.select(*SALES_KEYS, F.col("VENTAS_0").cast("double").alias("VENTAS_0"))
    return predictions.join(actual, SALES_KEYS).select(
        F.col("historia").cast("int").alias("historia"), *SALES_KEYS, "VENTAS_0",
        F.col("prediction_label").cast("double").alias("prediction_label"))


def model_error_breakdown(scored: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Forecast error per vehicle model: count, MAE, bias and total actual sales."""
    return scored.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col(y) - F.col(p))).alias("MAE"),
        F.avg(F.col(p) - F.col(y)).alias("bias"), F.sum(F.col(y)).cast("double").alias("total_actual"))


def accuracy_by_model_horizon(predictions: DataFrame, y: str = "VENTAS_0", p: str = "prediction_label") -> DataFrame:
    """Test-period accuracy of each history's predictions per vehicle model.

    One row per (historia, model): row count, the six metrics, bias (mean p - y)
    and total actual sales, so windows can be compared series by series.  A
    single aggregation keyed by (historia, model), combined map-side.
    """
    return predictions.groupBy("historia", MODEL).agg(
        F.count(F.lit(1)).alias("n"), *metric_columns(y, p),
        F.avg(F.col(p).cast("double") - F.col(y).cast("double")).alias("bias"),
        F.sum(F.col(y)).cast("double").alias("total_actual"))


def _windows_sql(base: dt.date = BASE_DATE, histories=HISTORIES) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {h} AS historia, DATE '{years_before(base, h)}' AS start" for h in histories)
    return rows


# Reference SQL (DuckDB) for the evaluation tables, over the feature-table SQL.
TIME_SPLIT_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL}), w AS ({_windows_sql()})
SELECT CAST(w.historia AS INTEGER) AS historia, f.SEMANA, f.cd_mode_come, f.cd_cia, f.cd_uneg_cont,
       f.cd_marca, f.cd_line_vehi,
       CASE WHEN f.SEMANA >= DATE '{BASE_DATE}' THEN 'test' ELSE 'train' END AS role
FROM f JOIN w ON f.SEMANA >= DATE '{BASE_DATE}' OR (f.SEMANA >= w.start AND f.SEMANA < DATE '{BASE_DATE}')
"""

BASELINE_MEAN_MODEL_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL}), w AS ({_windows_sql()}),
m AS (SELECT w.historia, avg(f.VENTAS_0) AS prediction FROM w JOIN f
      ON f.SEMANA >= w.start AND f.SEMANA < DATE '{BASE_DATE}' GROUP BY w.historia),
t AS (SELECT m.historia, m.prediction, f.VENTAS_0 FROM m JOIN f ON f.SEMANA >= DATE '{BASE_DATE}')
SELECT CAST(historia AS INTEGER) AS historia, COUNT(*) AS n_test, any_value(prediction) AS prediction,
       {metrics_sql('VENTAS_0', 'prediction')}
FROM t GROUP BY historia
"""
