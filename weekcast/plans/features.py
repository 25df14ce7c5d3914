"""The feature table: one row per weekly sales row with 207 lag columns.

Pipeline: weekly sales, quotes, rates and stock -> enriched panel -> per
(week, model) means -> calendar lags over a range window -> calendar fields ->
spread back to each code combination sold that week.

Columns: SEMANA, cd_mode_come, COTIZACIONES_1..52, DISPONIBLES_1..52,
TASA_CONSUMO_3..52, VENTAS_0..52, Mes, Semana_del_Anio, Trimestre, cd_cia,
cd_uneg_cont, cd_marca, cd_line_vehi.  Lags that never occur are all zero, so
the schema is fixed.  Zero also means unknown: stock starts in 2017 while
features start in 2015.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.dates import as_date, date_lit, iso_week_of, month_of, quarter_of
from weekcast.operators import lags as L
from weekcast.operators import weekly as W
from weekcast.sources import tables as T
from weekcast.sources.tables import ATTRIBUTES, MODEL, SALES_KEYS, WEEK

CALENDAR = ["Mes", "Semana_del_Anio", "Trimestre"]
FEATURE_COLUMNS = [WEEK, MODEL, *L.lag_columns(L.FEATURE_LAGS), *CALENDAR, *ATTRIBUTES]
PRUNED_COLUMNS = [WEEK, MODEL, *L.lag_columns(L.PRUNED_LAGS), *CALENDAR, *ATTRIBUTES]
TARGET = "VENTAS_0"


def weekly_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four weekly tables the features are built from, read from ``base_dir``."""
    return {
        "sales": W.weekly_sales(T.read_orders(spark, base_dir)),
        "quotes": W.weekly_quotes(T.read_quotes(spark, base_dir)),
        "rates": W.weekly_rates(T.read_rate_sheet(spark, base_dir)),
        "availability": W.recent_availability(T.read_stock(spark, base_dir)),
    }


def panel_from(spark: SparkSession, base_dir: str) -> DataFrame:
    t = weekly_inputs(spark, base_dir)
    return L.enriched_panel(t["sales"], t["quotes"], t["rates"], t["availability"])


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "Mes": month_of(WEEK).cast("int"),
        "Semana_del_Anio": iso_week_of(WEEK).cast("int"),
        "Trimestre": quarter_of(WEEK).cast("int"),
    })


def feature_matrix(sales: DataFrame, quotes: DataFrame, rates: DataFrame, availability: DataFrame,
                   lag_ranges: dict[str, tuple[int, int]] = L.FEATURE_LAGS,
                   since: dt.date | str = W.SALES_SINCE) -> DataFrame:
    """Feature rows from the four weekly tables (see module docstring)."""
    panel = L.enriched_panel(sales, quotes, rates, availability)
    return rows_with_lags(L.weekly_means(panel), lag_ranges).where(F.col(WEEK) >= date_lit(as_date(since)))


def rows_with_lags(means: DataFrame, lag_ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """Feature rows of all weeks and models in ``means``, one for each code combination sold."""
    lag_cols = L.lag_columns(lag_ranges)
    spread = add_calendar(L.calendar_lags(means, lag_ranges)).select(
        WEEK, MODEL, *lag_cols, *CALENDAR, F.explode("_combos").alias("_c")
    )
    return spread.select(WEEK, MODEL, *lag_cols, *CALENDAR, *[F.col(f"_c.{a}").alias(a) for a in ATTRIBUTES])


def features_from(spark: SparkSession, base_dir: str,
                  lag_ranges: dict[str, tuple[int, int]] = L.FEATURE_LAGS) -> DataFrame:
    t = weekly_inputs(spark, base_dir)
    return feature_matrix(t["sales"], t["quotes"], t["rates"], t["availability"], lag_ranges)


def prune_features(features: DataFrame) -> DataFrame:
    """Drop quote, stock and rate lags above 12 weeks; every sales lag stays."""
    return features.select(*PRUNED_COLUMNS)


def write_features(features: DataFrame, path: str) -> DataFrame:
    """Store the feature table ordered by week and model, and read it back.

    Range partitioning by week gives each file a narrow week span, so the
    history windows of training skip whole row groups when they filter by week.
    """
    features.orderBy(WEEK, MODEL).write.mode("overwrite").parquet(path)
    return features.sparkSession.read.parquet(path)


def calendar_weeks(sales: DataFrame) -> DataFrame:
    """Distinct sold weeks with month, ISO week number and quarter."""
    return add_calendar(sales.select(WEEK).distinct())


def row_ids(features: DataFrame) -> DataFrame:
    """A stable identifier per feature row, a function of its six key values only."""
    parts = [F.col(WEEK).cast("string")] + [F.col(c) for c in SALES_KEYS[1:]]
    # Length-prefixed parts keep ('a|', 'b') and ('a', '|b') apart.
    framed = F.concat(*[F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts])
    return features.select(*SALES_KEYS, F.sha2(framed, 256).alias("row_id"))


def _lag_select_sql(lag_ranges: dict[str, tuple[int, int]]) -> str:
    short = {"COTIZACIONES": "c", "DISPONIBLES": "d", "TASA_CONSUMO": "t", "VENTAS": "v"}
    cols = []
    for m in L.MEASURES:
        lo, hi = lag_ranges[m]
        for k in range(lo, hi + 1):
            cols.append(f"COALESCE(MAX(CASE WHEN k = {k} THEN p.{short[m]} END), 0.0) AS {m}_{k}")
    return ",\n       ".join(cols)


# Reference SQL (DuckDB) for the enriched panel: the same left joins and zero fills.
ENRICHED_PANEL_SQL = f"""
SELECT s.SEMANA, s.cd_mode_come, s.cd_cia, s.cd_uneg_cont, s.cd_marca, s.cd_line_vehi, s.VENTAS,
       COALESCE(q.COTIZACIONES, 0) AS COTIZACIONES,
       COALESCE(r.TASA_CONSUMO, 0.0) AS TASA_CONSUMO,
       COALESCE(a.disponibles, 0.0) AS DISPONIBLES
FROM ({W.WEEKLY_SALES_SQL}) s
LEFT JOIN ({W.WEEKLY_QUOTES_SQL}) q ON q.SEMANA = s.SEMANA AND q.cd_mode_come = s.cd_mode_come
LEFT JOIN ({W.WEEKLY_RATES_SQL}) r ON r.SEMANA = s.SEMANA
LEFT JOIN (SELECT SEMANA AS ts, cd_mode_come,
                  CASE WHEN disponibles IS NULL OR isnan(disponibles) THEN 0.0 ELSE disponibles END AS disponibles
           FROM ({W.RECENT_AVAILABILITY_SQL}) x) a
       ON a.ts = CAST(s.SEMANA AS TIMESTAMP) AND a.cd_mode_come = s.cd_mode_come
"""

# Reference SQL for the feature table, written as a band self-join with
# conditional averages, independent of the window formulation above.
FEATURE_MATRIX_SQL = f"""
WITH panel AS ({ENRICHED_PANEL_SQL}),
means AS (
  SELECT SEMANA, cd_mode_come, avg(VENTAS) AS v, avg(COTIZACIONES) AS c,
         avg(TASA_CONSUMO) AS t, avg(DISPONIBLES) AS d
  FROM panel GROUP BY SEMANA, cd_mode_come),
pairs AS (
  SELECT cur.SEMANA, cur.cd_mode_come, CAST((cur.SEMANA - p.SEMANA) / 7 AS INTEGER) AS k,
         p.v, p.c, p.t, p.d
  FROM means cur JOIN means p
    ON p.cd_mode_come = cur.cd_mode_come
   AND p.SEMANA BETWEEN cur.SEMANA - 364 AND cur.SEMANA),
lags AS (
  SELECT cur.SEMANA, cur.cd_mode_come,
       {_lag_select_sql(L.FEATURE_LAGS)}
  FROM (SELECT DISTINCT SEMANA, cd_mode_come FROM means) cur
  JOIN pairs p ON p.SEMANA = cur.SEMANA AND p.cd_mode_come = cur.cd_mode_come
  GROUP BY cur.SEMANA, cur.cd_mode_come)
SELECT l.*, CAST(month(l.SEMANA) AS INTEGER) AS Mes,
       CAST(weekofyear(l.SEMANA) AS INTEGER) AS Semana_del_Anio,
       CAST(quarter(l.SEMANA) AS INTEGER) AS Trimestre,
       s.cd_cia, s.cd_uneg_cont, s.cd_marca, s.cd_line_vehi
FROM lags l
JOIN (SELECT DISTINCT SEMANA, cd_mode_come, cd_cia, cd_uneg_cont, cd_marca, cd_line_vehi
      FROM ({W.WEEKLY_SALES_SQL}) w) s
  ON s.SEMANA = l.SEMANA AND s.cd_mode_come = l.cd_mode_come
"""

PRUNED_FEATURES_SQL = (
    "SELECT " + ", ".join(PRUNED_COLUMNS) + f" FROM ({FEATURE_MATRIX_SQL}) f"
)

WEEK_CALENDAR_SQL = f"""
SELECT SEMANA, CAST(month(SEMANA) AS INTEGER) AS Mes,
       CAST(weekofyear(SEMANA) AS INTEGER) AS Semana_del_Anio,
       CAST(quarter(SEMANA) AS INTEGER) AS Trimestre
FROM (SELECT DISTINCT SEMANA FROM ({W.WEEKLY_SALES_SQL}) s) w
"""
