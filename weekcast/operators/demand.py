"""What was known of demand at a time, and where it was.

Orders are loaded up to months after their date.  ``delay`` is the number of weeks
from an order's week to the first Monday that begins after it was loaded, so at a Monday
k weeks later exactly the orders with a delay of at most k are known.  Everything
here starts from counts by week and delay, which stay small whatever the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import as_date, date_lit, is_monday_midnight, timestamp_lit, week_of
from weekcast.operators.weekly import AVAILABILITY_SINCE, SALES_SINCE, WEEKLY_QUOTES_SQL, WEEKLY_SALES_SQL, counted_orders
from weekcast.sources.tables import MODEL, SALES_KEYS, WEEK

PLANNED_FROM = dt.date(2024, 11, 1)
YEAR = 52


def _delayed(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Counted orders by ``keys`` and loading delay in weeks."""
    delay = (F.datediff(F.date_add(week_of("fe_carga"), 7), F.col(WEEK)) / 7).cast("int")
    return counted_orders(orders, SALES_SINCE, "fe_carga").select(*keys, delay.alias("delay")).groupBy(
        *keys, "delay").agg(F.count(F.lit(1)).alias("n"))


def _weeks_later(weeks: Column) -> Column:
    return F.date_add(F.col(WEEK), weeks * 7)


def _sum_if(condition: Column, value: str = "n") -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")


def sales_lags_as_known(orders: DataFrame) -> DataFrame:
    """Sales lags 1..52 of every sold week and model, as loaded when the week began and as they ended."""
    # Counts move to their model once; grouping them and looking back a year then needs no further shuffle.
    counts = _delayed(orders, SALES_KEYS).repartition(MODEL)
    weekly = counts.groupBy(*SALES_KEYS).agg(F.collect_list(F.struct("delay", "n")).alias("loads")).groupBy(WEEK, MODEL).agg(
        F.collect_list("loads").alias("series"))
    before = Window.partitionBy(MODEL).orderBy(F.unix_date(WEEK)).rangeBetween(-7 * YEAR, -7)
    past = F.collect_list(F.struct(F.col(WEEK).alias("week"), "series")).over(before)
    lagged = weekly.select(WEEK, MODEL, past.alias("past")).select(WEEK, MODEL, F.explode("past").alias("p")).select(
        WEEK, MODEL, (F.datediff(WEEK, "p.week") / 7).cast("int").alias("lag"), "p.series")

    def mean_count(wanted: Column | None) -> Column:
        """Mean orders of the code combinations that have any, 0 if none has."""
        def count(loads: Column) -> Column:
            known = loads if wanted is None else F.filter(loads, lambda load: load["delay"] <= wanted)
            return F.aggregate(known, F.lit(0).cast("long"), lambda total, load: total + load["n"])

        counts = F.filter(F.transform("series", count), lambda n: n > 0)
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.when(F.size(counts) > 0, total / F.size(counts)).otherwise(0.0)

    return lagged.select(
        WEEK, MODEL, "lag", mean_count(F.col("lag")).alias("ventas_known"), mean_count(None).alias("ventas_final"))


def branch_forecast(orders: DataFrame, since: dt.date | str = PLANNED_FROM) -> DataFrame:
    """Last week's sales of each model, split over the branches by their share of its past 52 weeks of orders.

    A model without orders in that time gets one row with no branch.
    """
    since = as_date(since)
    sales = counted_orders(orders).groupBy(WEEK, MODEL).agg(F.count(F.lit(1)).alias("n"))
    last_week = sales.select(_weeks_later(F.lit(1)).alias(WEEK), MODEL, F.col("n").cast("double").alias("p"))
    planned = sales.where(F.col(WEEK) >= date_lit(since)).select(WEEK, MODEL).join(last_week, [WEEK, MODEL], "left").fillna(0.0, ["p"])
    placed = orders.where(F.col(MODEL).isNotNull() & F.col("cd_sucu").isNotNull() & (
        F.col("fe_pedi_cli") >= timestamp_lit(since - dt.timedelta(weeks=YEAR + 1))))
    recent = placed.groupBy(week_of("fe_pedi_cli").alias(WEEK), MODEL, "cd_sucu").agg(F.count(F.lit(1)).alias("n"))
    sent = recent.select(F.explode(F.sequence(F.lit(1), F.lit(YEAR))).alias("lag"), "*").withColumn(WEEK, _weeks_later(F.col("lag")))
    shares = sent.groupBy(WEEK, MODEL, "cd_sucu").agg(F.sum("n").alias("n")).withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(WEEK, MODEL)))
    share = F.coalesce("share", F.lit(1.0))
    return planned.join(shares, [WEEK, MODEL], "left").select(WEEK, MODEL, "cd_sucu", share.alias("share"), (F.col("p") * share).alias("forecast"))


def weekly_sales_nowcast(orders: DataFrame, since: dt.date | str = PLANNED_FROM, newest: int = 20, compared: int = YEAR) -> DataFrame:
    """Where the orders of the latest ``newest`` weeks will end, seen from every Monday since a day.

    The share of orders usually loaded after as many weeks comes from the ``compared``
    weeks before those, as far as they were known by then.
    """
    by_model = _delayed(orders, [WEEK, MODEL])
    last = F.broadcast(by_model.agg(F.date_add(F.max(WEEK), 7).alias("_last")))
    age = F.explode(F.sequence(F.lit(1), F.lit(newest + compared))).alias("age")
    by_week = by_model.groupBy(WEEK, "delay").agg(F.sum("n").alias("n"))

    def seen(counts: DataFrame, *keys: str) -> DataFrame:
        rows = counts.select(age, "*").withColumn("as_of", _weeks_later(F.col("age")))
        return rows.where(F.col("as_of") >= date_lit(since)).join(last, F.col("as_of") <= F.col("_last")).select("as_of", WEEK, "age", "delay", "n", *keys)

    older = seen(by_week).where((F.col("age") > newest) & (F.col("delay") <= F.col("age"))).select(
        "as_of", "delay", "n", F.explode(F.sequence(F.lit(1), F.lit(newest))).alias("age"))
    usual = older.groupBy("as_of", "age").agg((_sum_if(F.col("delay") <= F.col("age")) / F.sum("n")).alias("completeness"))
    recent = seen(by_model, MODEL).where(F.col("age") <= newest).groupBy("as_of", WEEK, MODEL, "age").agg(
        _sum_if(F.col("delay") <= F.col("age")).alias("known"), F.sum("n").alias("final"))
    return recent.where("known > 0").join(usual, ["as_of", "age"], "left").select(
        "as_of", WEEK, MODEL, "known", "completeness", F.try_divide("known", F.expr("nullif(completeness, 0D)")).alias("estimate"), "final")


def lost_sales(sales: DataFrame, quotes: DataFrame, stock: DataFrame) -> DataFrame:
    """Weeks in which a model was out of stock: its orders, and those its quotes usually bring when there is stock.

    Weekly sales and quotes are given.  A week without a usable stock row is neither in nor out of stock.
    """
    usable = stock.where((F.col(WEEK) >= timestamp_lit(AVAILABILITY_SINCE)) & is_monday_midnight(WEEK) & F.col("disponibles").isNotNull()
                         & ~F.isnan("disponibles"))
    state = usable.groupBy(F.to_date(WEEK).alias(WEEK), MODEL).agg(F.max(F.col("disponibles") > 0).alias("in_stock"))
    sold = sales.groupBy(WEEK, MODEL).agg(F.sum("VENTAS").alias("ventas"))
    asked = quotes.select(WEEK, MODEL, F.col("COTIZACIONES").alias("cotizaciones"))
    weeks = state.join(sold, [WEEK, MODEL], "left").join(asked, [WEEK, MODEL], "left").fillna(0, ["ventas", "cotizaciones"])
    before = Window.partitionBy(MODEL).orderBy(F.unix_date(WEEK)).rangeBetween(-7 * YEAR, -7)

    def supplied(c: str) -> Column:
        return F.sum(F.when(F.col("in_stock"), F.col(c))).over(before)

    rate = F.try_divide(supplied("ventas"), supplied("cotizaciones"))
    return weeks.withColumn("usual_rate", rate).where(~F.col("in_stock")).select(
        WEEK, MODEL, "ventas", "cotizaciones", "usual_rate", (F.col("cotizaciones") * F.col("usual_rate")).alias("expected"))


# Reference SQL (DuckDB), written from the single orders with range joins.
_COUNTED_SQL = """
SELECT CAST(date_trunc('week', fe_pedi_cli) AS DATE) AS SEMANA, cd_mode_come, cd_cia, cd_uneg_cont, cd_marca, cd_line_vehi, fe_carga
FROM vehicle_orders
WHERE fe_pedi_cli IS NOT NULL AND cd_mode_come IS NOT NULL AND cd_cia IS NOT NULL AND cd_uneg_cont IS NOT NULL
  AND cd_marca IS NOT NULL AND cd_line_vehi IS NOT NULL AND CAST(date_trunc('week', fe_pedi_cli) AS DATE) >= DATE '2015-01-01'
"""

SALES_LAGS_AS_KNOWN_SQL = f"""
WITH o AS ({_COUNTED_SQL}), t AS (SELECT DISTINCT SEMANA, cd_mode_come FROM o),
combos AS (
  SELECT t.SEMANA, t.cd_mode_come, CAST((t.SEMANA - o.SEMANA) / 7 AS INTEGER) AS lag, COUNT(*) AS final,
         COUNT(*) FILTER (o.fe_carga < CAST(t.SEMANA AS TIMESTAMP)) AS known
  FROM t JOIN o ON o.cd_mode_come = t.cd_mode_come AND o.SEMANA BETWEEN t.SEMANA - 364 AND t.SEMANA - 7
  GROUP BY t.SEMANA, t.cd_mode_come, o.SEMANA, o.cd_cia, o.cd_uneg_cont, o.cd_marca, o.cd_line_vehi)
SELECT SEMANA, cd_mode_come, lag, COALESCE(avg(known) FILTER (known > 0), 0.0) AS ventas_known, avg(final) AS ventas_final
FROM combos GROUP BY SEMANA, cd_mode_come, lag
"""

BRANCH_FORECAST_SQL = f"""
WITH s AS ({WEEKLY_SALES_SQL}),
t AS (SELECT w.SEMANA, w.cd_mode_come, COALESCE((SELECT sum(VENTAS) FROM s WHERE s.cd_mode_come = w.cd_mode_come AND s.SEMANA = w.SEMANA - 7), 0) AS p
      FROM (SELECT DISTINCT SEMANA, cd_mode_come FROM s WHERE SEMANA >= DATE '2024-11-01') w),
b AS (SELECT t.SEMANA, t.cd_mode_come, o.cd_sucu, COUNT(*) AS n FROM t JOIN vehicle_orders o ON o.cd_mode_come = t.cd_mode_come
      AND CAST(date_trunc('week', o.fe_pedi_cli) AS DATE) BETWEEN t.SEMANA - 364 AND t.SEMANA - 7 AND o.cd_sucu IS NOT NULL GROUP BY ALL),
f AS (SELECT *, n / sum(n) OVER (PARTITION BY SEMANA, cd_mode_come) AS share FROM b)
SELECT t.SEMANA, t.cd_mode_come, f.cd_sucu, COALESCE(f.share, 1.0) AS share, CAST(t.p AS DOUBLE) * COALESCE(f.share, 1.0) AS forecast
FROM t LEFT JOIN f ON f.SEMANA = t.SEMANA AND f.cd_mode_come = t.cd_mode_come
"""

WEEKLY_SALES_NOWCAST_SQL = f"""
WITH o AS ({_COUNTED_SQL}),
a AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-11-04', (SELECT CAST(max(SEMANA) + 7 AS TIMESTAMP) FROM o), INTERVAL 7 DAYS)) AS DATE) AS as_of),
c AS (SELECT as_of, k, COUNT(*) FILTER (o.fe_carga < CAST(o.SEMANA + 7 * k AS TIMESTAMP)) / COUNT(*) AS completeness
      FROM a CROSS JOIN (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS k) ks
      JOIN o ON o.SEMANA BETWEEN as_of - 504 AND as_of - 147 AND o.fe_carga < CAST(as_of AS TIMESTAMP) GROUP BY as_of, k),
r AS (SELECT as_of, SEMANA, cd_mode_come, COUNT(*) FILTER (fe_carga < CAST(as_of AS TIMESTAMP)) AS known, COUNT(*) AS final
      FROM a JOIN o ON o.SEMANA BETWEEN as_of - 140 AND as_of - 7 GROUP BY ALL)
SELECT r.as_of, r.SEMANA, r.cd_mode_come, r.known, c.completeness, r.known / NULLIF(c.completeness, 0) AS estimate, r.final
FROM r LEFT JOIN c ON c.as_of = r.as_of AND c.k = (r.as_of - r.SEMANA) / 7 WHERE r.known > 0
"""

LOST_SALES_SQL = f"""
WITH k AS (SELECT CAST(SEMANA AS DATE) AS SEMANA, cd_mode_come, max(disponibles > 0) AS in_stock FROM stock_weekly
           WHERE SEMANA >= TIMESTAMP '2017-01-01' AND isodow(SEMANA) = 1 AND SEMANA = CAST(CAST(SEMANA AS DATE) AS TIMESTAMP)
             AND disponibles IS NOT NULL AND NOT isnan(disponibles) GROUP BY ALL),
v AS (SELECT SEMANA, cd_mode_come, sum(VENTAS) AS ventas FROM ({WEEKLY_SALES_SQL}) s GROUP BY ALL),
w AS (SELECT k.*, CAST(COALESCE(v.ventas, 0) AS BIGINT) AS ventas, COALESCE(q.COTIZACIONES, 0) AS cotizaciones
      FROM k LEFT JOIN v USING (SEMANA, cd_mode_come) LEFT JOIN ({WEEKLY_QUOTES_SQL}) q USING (SEMANA, cd_mode_come)),
r AS (SELECT o.SEMANA, o.cd_mode_come, o.ventas, o.cotizaciones, sum(i.ventas) / NULLIF(sum(i.cotizaciones), 0) AS usual_rate
      FROM w o LEFT JOIN w i ON i.cd_mode_come = o.cd_mode_come AND i.in_stock AND i.SEMANA BETWEEN o.SEMANA - 364 AND o.SEMANA - 7
      WHERE NOT o.in_stock GROUP BY ALL)
SELECT *, cotizaciones * usual_rate AS expected FROM r
"""
