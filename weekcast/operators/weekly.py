"""Weekly tables: sales, quotes, rates and stock by Monday-named week.

These are the inputs of the feature table.  Each is a grouped aggregate with
map-side partial aggregation, so a model that holds a large share of the raw
rows is reduced inside each task before the shuffle; what crosses the network
is bounded by weeks x models x code combinations, not by raw row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import (as_date, date_lit, is_monday_midnight, timestamp_lit,
                                      week_cutoff_filter, week_of)
from weekcast.sources.tables import ATTRIBUTES, MODEL, SALES_KEYS, WEEK, name_rate_columns

SALES_SINCE = dt.date(2015, 1, 1)
AVAILABILITY_SINCE = dt.date(2017, 1, 1)


def counted_orders(orders: DataFrame, since: dt.date | str = SALES_SINCE, *extra: str) -> DataFrame:
    """The order rows that weekly sales count, by week and codes, with ``extra`` columns.

    Rows with a NULL date or code are dropped; every other row counts, repeats
    and corrections included; the branch is ignored.  The cutoff applies to the
    Monday, so orders of the first days of a year can fall in the previous week
    and be dropped.
    """
    since = as_date(since)
    qualifying = orders.where(F.col("fe_pedi_cli").isNotNull())
    for c in [MODEL, *ATTRIBUTES]:
        qualifying = qualifying.where(F.col(c).isNotNull())
    return (
        qualifying.where(week_cutoff_filter("fe_pedi_cli", since))
        .select(week_of("fe_pedi_cli").alias(WEEK), MODEL, *ATTRIBUTES, *extra)
        .where(F.col(WEEK) >= date_lit(since))
    )


def weekly_sales(orders: DataFrame, since: dt.date | str = SALES_SINCE) -> DataFrame:
    """Order rows per week, model, company, unit, brand and line (see ``counted_orders``)."""
    return counted_orders(orders, since).groupBy(*SALES_KEYS).agg(F.count(F.lit(1)).alias("VENTAS"))


def mean_weekly_sales(sales: DataFrame) -> DataFrame:
    """Each weekly sales row with ``VENTAS_0``, the mean sales of its week and model over all code combinations."""
    mean = F.avg("VENTAS").over(Window.partitionBy(WEEK, MODEL))
    return sales.select(*SALES_KEYS, mean.alias("VENTAS_0"))


def weekly_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows per week and model over the whole history; other codes are ignored."""
    return (
        quotes.where(F.col(MODEL).isNotNull())
        .select(week_of("fe_grab_pros").alias(WEEK), MODEL)
        .groupBy(WEEK, MODEL)
        .agg(F.count(F.lit(1)).alias("COTIZACIONES"))
    )


def weekly_rates(rate_sheet: DataFrame) -> DataFrame:
    """(week, consumer-credit rate) rows of the rate sheet, one per observation.

    The sheet's columns are taken by position and must be exactly seven.  Rows
    with a NULL (or NaN) date or consumer rate are dropped; a week with two
    observations keeps both.
    """
    named = name_rate_columns(rate_sheet)
    return (
        named.select(week_of("periodo").alias(WEEK), F.col("consumo").alias("TASA_CONSUMO"))
        .dropna(how="any")
    )


def weekly_rate_mean(rate_sheet: DataFrame) -> DataFrame:
    """One consumer-credit rate per week: the mean of that week's non-NULL observations."""
    return (
        weekly_rates(rate_sheet)
        .groupBy(WEEK)
        .agg(F.avg("TASA_CONSUMO").alias("TASA_CONSUMO"), F.count(F.lit(1)).alias("n_obs"))
    )


def recent_availability(stock: DataFrame, since: dt.date | str = AVAILABILITY_SINCE) -> DataFrame:
    """Stock rows from ``since`` on, unchanged: repeats, restatements and odd dates pass through."""
    return stock.where(F.col(WEEK) >= timestamp_lit(since)).select(WEEK, MODEL, "disponibles")


def zero_if_missing(c: str) -> F.Column:
    """NULL and NaN as 0, the way the features treat gaps."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))


def monday_stock(availability: DataFrame) -> DataFrame:
    """Availability rows dated a Monday at midnight, with the week as a DATE.

    Rows of other weekdays or times never meet a sales week, so they are dropped
    here; the value is kept per row (NULL as 0) so restatements can be averaged.
    """
    return (
        availability.where(is_monday_midnight(WEEK))
        .select(F.to_date(WEEK).alias(WEEK), MODEL, zero_if_missing("disponibles").alias("disponibles"))
    )


def stock_by_week(stock: DataFrame, since: dt.date | str = AVAILABILITY_SINCE) -> DataFrame:
    """Units available per Monday week and model: NULL as 0, restated rows averaged."""
    return (
        monday_stock(recent_availability(stock, since))
        .groupBy(WEEK, MODEL)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("disponibles").alias("disponibles"))
    )


# Reference SQL (DuckDB dialect, over the raw tables registered as views under
# their names) stating what each weekly table holds; tests compare against it.
WEEKLY_SALES_SQL = """
SELECT CAST(date_trunc('week', fe_pedi_cli) AS DATE) AS SEMANA, cd_mode_come, cd_cia,
       cd_uneg_cont, cd_marca, cd_line_vehi, COUNT(*) AS VENTAS
FROM vehicle_orders
WHERE fe_pedi_cli IS NOT NULL AND cd_mode_come IS NOT NULL AND cd_cia IS NOT NULL
  AND cd_uneg_cont IS NOT NULL AND cd_marca IS NOT NULL AND cd_line_vehi IS NOT NULL
  AND CAST(date_trunc('week', fe_pedi_cli) AS DATE) >= DATE '2015-01-01'
GROUP BY ALL
"""

WEEKLY_QUOTES_SQL = """
SELECT CAST(date_trunc('week', fe_grab_pros) AS DATE) AS SEMANA, cd_mode_come,
       COUNT(*) AS COTIZACIONES
FROM quote_requests WHERE cd_mode_come IS NOT NULL GROUP BY ALL
"""

WEEKLY_RATES_SQL = """
SELECT CAST(date_trunc('week', periodo) AS DATE) AS SEMANA, consumo AS TASA_CONSUMO
FROM credit_rates WHERE periodo IS NOT NULL AND consumo IS NOT NULL AND NOT isnan(consumo)
"""

WEEKLY_RATE_MEAN_SQL = f"""
SELECT SEMANA, avg(TASA_CONSUMO) AS TASA_CONSUMO, COUNT(*) AS n_obs
FROM ({WEEKLY_RATES_SQL}) r GROUP BY SEMANA
"""

RECENT_AVAILABILITY_SQL = """
SELECT SEMANA, cd_mode_come, disponibles FROM stock_weekly
WHERE SEMANA >= TIMESTAMP '2017-01-01 00:00:00'
"""

STOCK_BY_WEEK_SQL = """
SELECT CAST(SEMANA AS DATE) AS SEMANA, cd_mode_come, COUNT(*) AS n_rows,
       avg(CASE WHEN disponibles IS NULL OR isnan(disponibles) THEN 0 ELSE disponibles END) AS disponibles
FROM stock_weekly
WHERE SEMANA >= TIMESTAMP '2017-01-01 00:00:00' AND isodow(SEMANA) = 1
  AND SEMANA = CAST(CAST(SEMANA AS DATE) AS TIMESTAMP)
GROUP BY ALL
"""

PRICE_DAYS_SQL = """
SELECT CAST(fe_grab_list AS DATE) AS fecha, cd_mode_come FROM price_list_entries
"""
