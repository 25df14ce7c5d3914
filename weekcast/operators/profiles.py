"""Per-model and per-week profiles of the demand series.

Planning views built on the weekly tables: model lifecycles, weeks of supply,
quote-to-order funnels, branch-level counts, gaps in a model's weekly series and
how many feature rows carry no history at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import as_date, date_lit, day_of, iso_week_of, week_cutoff_filter, week_of
from weekcast.operators import lags as L
from weekcast.operators.weekly import (SALES_SINCE, STOCK_BY_WEEK_SQL, WEEKLY_QUOTES_SQL,
                                       WEEKLY_SALES_SQL)
from weekcast.sources.tables import MODEL, WEEK


def distinct_sales_weeks(sales: DataFrame) -> DataFrame:
    """Weeks present in the weekly sales table with their model and order counts."""
    return sales.groupBy(WEEK).agg(F.count_distinct(MODEL).alias("n_models"),
                                   F.sum("VENTAS").cast("bigint").alias("n_orders"))


def model_totals(sales: DataFrame) -> DataFrame:
    """Weekly sales summed over code combinations: one row per (week, model)."""
    return sales.groupBy(WEEK, MODEL).agg(F.sum("VENTAS").cast("bigint").alias("v"))


def model_lifecycle(orders: DataFrame, quotes: DataFrame, prices: DataFrame, stock: DataFrame) -> DataFrame:
    """First and last day and row count of each model code in each of the four inputs.

    The four inputs are stacked into one narrow table and aggregated once, so
    there is a single shuffle keyed by code, after map-side combining.
    """
    kinds = [("order", orders, "fe_pedi_cli"), ("quote", quotes, "fe_grab_pros"),
             ("list", prices, "fe_grab_list"), ("stock", stock, WEEK)]
    parts = []
    for kind, df, ts in kinds:
        cols = [F.col(MODEL)]
        for other, _, _ in kinds:
            day = day_of(ts) if other == kind else F.lit(None).cast("date")
            cols += [day.alias(f"_{other}_day"), F.lit(1 if other == kind else 0).alias(f"_{other}_n")]
        parts.append(df.where(F.col(MODEL).isNotNull()).select(*cols))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aggs = []
    names = {"order": "n_orders", "quote": "n_quotes", "list": "n_list_entries", "stock": "n_stock_rows"}
    for kind, _, _ in kinds:
        aggs += [F.min(f"_{kind}_day").alias(f"first_{kind}_day"), F.max(f"_{kind}_day").alias(f"last_{kind}_day"),
                 F.sum(f"_{kind}_n").cast("bigint").alias(names[kind])]
    return stacked.groupBy(MODEL).agg(*aggs)


def weeks_of_supply(stock_weeks: DataFrame, sales: DataFrame) -> DataFrame:
    """Units available over the mean weekly orders of the four weeks before.

    Each weekly total is sent forward to the four weeks it counts for and summed
    there, so the trailing sum is an equi-join instead of a range join.
    """
    totals = model_totals(sales)
    trailing = (
        totals.select(MODEL, "v", F.explode(F.array(*[F.lit(d) for d in (7, 14, 21, 28)])).alias("_off"),
                      F.col(WEEK).alias("_w"))
        .select(F.date_add("_w", F.col("_off")).alias(WEEK), MODEL, "v")
        .groupBy(WEEK, MODEL).agg(F.sum("v").cast("bigint").alias("sales_4w"))
    )
    joined = stock_weeks.select(WEEK, MODEL, "disponibles").join(trailing, [WEEK, MODEL], "left")
    sales_4w = F.coalesce(F.col("sales_4w"), F.lit(0).cast("bigint"))
    return joined.select(
        WEEK, MODEL, "disponibles", sales_4w.alias("sales_4w"),
        F.when(sales_4w != 0, F.try_divide(F.col("disponibles"), sales_4w / F.lit(4.0))).alias("weeks_of_supply"),
    )


def unmatched_quote_models(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Models quoted to prospects but never ordered, with quote counts and span."""
    quoted = quotes.where(F.col(MODEL).isNotNull()).groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min(day_of("fe_grab_pros")).alias("first_quote_day"),
        F.max(day_of("fe_grab_pros")).alias("last_quote_day"))
    ordered = orders.where(F.col(MODEL).isNotNull()).select(MODEL).distinct()
    return quoted.join(ordered, MODEL, "left_anti")


def branch_weekly_orders(orders: DataFrame, since: dt.date | str = SALES_SINCE) -> DataFrame:
    """Order rows and distinct order numbers per week, branch and model."""
    since = as_date(since)
    return (
        orders.where(F.col("fe_pedi_cli").isNotNull() & F.col("cd_sucu").isNotNull()
                     & F.col(MODEL).isNotNull() & week_cutoff_filter("fe_pedi_cli", since))
        .select(week_of("fe_pedi_cli").alias(WEEK), "cd_sucu", MODEL, "order_id")
        .where(F.col(WEEK) >= date_lit(since))
        .groupBy(WEEK, "cd_sucu", MODEL)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders"))
    )


def sales_series_gaps(sales: DataFrame) -> DataFrame:
    """Span of each model's weekly series and the weeks inside it without a sale."""
    per = sales.select(WEEK, MODEL).distinct().groupBy(MODEL).agg(
        F.min(WEEK).alias("first_week"), F.max(WEEK).alias("last_week"), F.count(F.lit(1)).alias("n_weeks"))
    span = (F.datediff("last_week", "first_week") / F.lit(7)).cast("bigint") + F.lit(1)
    return per.withColumn("n_gap_weeks", span - F.col("n_weeks"))


def weekly_demand_funnel(sales: DataFrame, quotes_weekly: DataFrame,
                         since: dt.date | str = SALES_SINCE) -> DataFrame:
    """Quotes next to vehicles ordered per week and model, and their ratio."""
    ventas = model_totals(sales).withColumnRenamed("v", "ventas")
    cot = quotes_weekly.where(F.col(WEEK) >= date_lit(as_date(since))).select(
        WEEK, MODEL, F.col("COTIZACIONES").alias("cotizaciones"))
    joined = ventas.join(cot, [WEEK, MODEL], "full_outer")
    v = F.coalesce(F.col("ventas"), F.lit(0).cast("bigint"))
    c = F.coalesce(F.col("cotizaciones"), F.lit(0).cast("bigint"))
    return joined.select(WEEK, MODEL, v.alias("ventas"), c.alias("cotizaciones"),
                         F.when(c != 0, F.try_divide(v.cast("double"), c.cast("double"))).alias("conversion"))


# Calendar weeks in the trailing brand-level moving average.
TREND_WEEKS = 13


def sales_trend_by_brand(sales: DataFrame, weeks: int = TREND_WEEKS) -> DataFrame:
    """Orders per week, brand and line with their trailing ``weeks``-week sum and mean.

    The window covers the current Monday and the ``weeks - 1`` Mondays before
    it; weeks without orders count as zero in the mean.  It runs over weekly
    totals, so a partition holds one row per calendar week of a (brand, line)
    however many orders the brand takes.
    """
    totals = sales.groupBy(WEEK, "cd_marca", "cd_line_vehi").agg(F.sum("VENTAS").cast("bigint").alias("ventas"))
    trailing = (Window.partitionBy("cd_marca", "cd_line_vehi").orderBy(F.unix_date(F.col(WEEK)))
                .rangeBetween(-7 * (weeks - 1), 0))
    total = F.sum("ventas").over(trailing)
    return totals.select(WEEK, "cd_marca", "cd_line_vehi", "ventas", total.cast("bigint").alias("ventas_trailing"),
                         (total / F.lit(float(weeks))).alias("ventas_moving_avg"))


def sales_seasonality(sales: DataFrame) -> DataFrame:
    """Each model's mean weekly orders per ISO week of the year, as an index.

    Over the weeks a model sold: ``mean_orders`` is its mean weekly total in
    that ISO week across years and ``seasonal_index`` that mean over the
    model's mean across all its sold weeks (1.0 = an ordinary week).  Weekly
    totals are grouped once by (model, ISO week); the per-model baseline is a
    window over at most 53 rows per model, so a hot model costs no more than
    any other.
    """
    iso = model_totals(sales).withColumn("Semana_del_Anio", iso_week_of(WEEK).cast("int"))
    by_week = iso.groupBy(MODEL, "Semana_del_Anio").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.sum("v").alias("_sum"))
    per_model = Window.partitionBy(MODEL)
    model_mean = F.sum("_sum").over(per_model) / F.sum("n_weeks").over(per_model)
    mean = F.col("_sum") / F.col("n_weeks")
    return by_week.select(MODEL, "Semana_del_Anio", "n_weeks", mean.alias("mean_orders"),
                          (mean / model_mean).alias("seasonal_index"))


# Weeks compared on each side of a list-price change.
PRICE_EFFECT_WEEKS = 4


def price_change_effect(sales: DataFrame, prices: DataFrame, weeks: int = PRICE_EFFECT_WEEKS) -> DataFrame:
    """Orders of a model in the weeks before and after each change of its list price.

    A model's price on a list day is the mean of its non-NULL entries that day;
    a change is a list day whose price differs from the model's price on its
    previous priced list day.  A list is in force from the first Monday after
    its day, so the change takes effect that Monday: ``orders_before`` sums the
    ``weeks`` weeks before it and ``orders_after`` that week and the
    ``weeks - 1`` after.  Each change is copied to its ``2 * weeks`` weeks and
    left-joined to the weekly totals, so no range join is needed and every
    change keeps its row.  A sum is NULL when some of its weeks lie outside the
    order history, where no orders means nothing.
    """
    first, last = sales.agg(F.min(WEEK), F.max(WEEK)).first()
    priced = (prices.where(F.col(MODEL).isNotNull() & F.col("vl_lista").isNotNull())
              .groupBy(day_of("fe_grab_list").alias("fecha"), MODEL).agg(F.avg("vl_lista").alias("new_price")))
    by_model = Window.partitionBy(MODEL).orderBy("fecha")
    changes = (priced.select("fecha", MODEL, "new_price", F.lag("fecha").over(by_model).alias("prev_fecha"),
                             F.lag("new_price").over(by_model).alias("prev_price"))
               .where(F.col("prev_price").isNotNull() & (F.col("new_price") != F.col("prev_price")))
               .withColumn("effective_week", F.date_add(week_of("fecha"), 7)))
    offsets = F.explode(F.array(*[F.lit(k) for k in range(-weeks, weeks)])).alias("_k")
    event = [MODEL, "fecha", "prev_fecha", "effective_week", "prev_price", "new_price"]
    windows = changes.select(*event, offsets).select(
        *event, F.date_add("effective_week", F.col("_k") * 7).alias(WEEK), (F.col("_k") < 0).alias("_before"))
    v = F.coalesce(F.col("v"), F.lit(0).cast("bigint"))

    def total(side: F.Column, begin: int, end: int) -> F.Column:
        """Orders of one side, given its first and last week next to the effective one."""
        known = (F.date_add("effective_week", 7 * begin) >= F.lit(first)) & (F.date_add("effective_week", 7 * end) <= F.lit(last))
        return F.when(known, F.sum(F.when(side, v).otherwise(0))).cast("bigint")

    return (windows.join(model_totals(sales), [WEEK, MODEL], "left")
            .groupBy(*event)
            .agg(total(F.col("_before"), -weeks, -1).alias("orders_before"),
                 total(~F.col("_before"), 0, weeks - 1).alias("orders_after"))
            .select(*event, ((F.col("new_price") - F.col("prev_price")) / F.col("prev_price")).alias("price_change"),
                    "orders_before", "orders_after"))


# History lags per measure whose all-zero rows mean "no history".
COVERAGE_LAGS = {"COTIZACIONES": (1, 52), "DISPONIBLES": (1, 52), "TASA_CONSUMO": (3, 52), "VENTAS": (1, 52)}


def lag_coverage(features: DataFrame) -> DataFrame:
    """Per year and measure, feature rows whose history lags of that measure are all zero."""
    flags = []
    for m in L.MEASURES:
        lo, hi = COVERAGE_LAGS[m]
        any_nonzero = F.greatest(*[F.abs(F.col(f"{m}_{k}")) for k in range(lo, hi + 1)]) != 0
        flags.append(F.struct(F.lit(m).alias("measure"), (~any_nonzero).alias("empty")))
    cells = features.select(F.year(WEEK).alias("year"), F.explode(F.array(*flags)).alias("_f"))
    return (
        cells.groupBy("year", F.col("_f.measure").alias("measure"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("_f.empty"), F.lit(1))).alias("n_empty"))
        .withColumn("share_empty", F.col("n_empty") / F.col("n_rows"))
    )


# Reference SQL (DuckDB) for the profiles.
DISTINCT_SALES_WEEKS_SQL = f"""
SELECT SEMANA, COUNT(DISTINCT cd_mode_come) AS n_models, CAST(sum(VENTAS) AS BIGINT) AS n_orders
FROM ({WEEKLY_SALES_SQL}) s GROUP BY SEMANA
"""

MODEL_LIFECYCLE_SQL = """
WITH o AS (SELECT cd_mode_come, min(CAST(fe_pedi_cli AS DATE)) AS first_order_day,
                  max(CAST(fe_pedi_cli AS DATE)) AS last_order_day, COUNT(*) AS n_orders
           FROM vehicle_orders WHERE cd_mode_come IS NOT NULL GROUP BY ALL),
q AS (SELECT cd_mode_come, min(CAST(fe_grab_pros AS DATE)) AS first_quote_day,
             max(CAST(fe_grab_pros AS DATE)) AS last_quote_day, COUNT(*) AS n_quotes
      FROM quote_requests WHERE cd_mode_come IS NOT NULL GROUP BY ALL),
l AS (SELECT cd_mode_come, min(CAST(fe_grab_list AS DATE)) AS first_list_day,
             max(CAST(fe_grab_list AS DATE)) AS last_list_day, COUNT(*) AS n_list_entries
      FROM price_list_entries WHERE cd_mode_come IS NOT NULL GROUP BY ALL),
s AS (SELECT cd_mode_come, min(CAST(SEMANA AS DATE)) AS first_stock_day,
             max(CAST(SEMANA AS DATE)) AS last_stock_day, COUNT(*) AS n_stock_rows
      FROM stock_weekly WHERE cd_mode_come IS NOT NULL GROUP BY ALL),
k AS (SELECT cd_mode_come FROM o UNION SELECT cd_mode_come FROM q
      UNION SELECT cd_mode_come FROM l UNION SELECT cd_mode_come FROM s)
SELECT k.cd_mode_come, first_order_day, last_order_day, COALESCE(n_orders, 0) AS n_orders,
       first_quote_day, last_quote_day, COALESCE(n_quotes, 0) AS n_quotes,
       first_list_day, last_list_day, COALESCE(n_list_entries, 0) AS n_list_entries,
       first_stock_day, last_stock_day, COALESCE(n_stock_rows, 0) AS n_stock_rows
FROM k LEFT JOIN o USING (cd_mode_come) LEFT JOIN q USING (cd_mode_come)
LEFT JOIN l USING (cd_mode_come) LEFT JOIN s USING (cd_mode_come)
"""

WEEKS_OF_SUPPLY_SQL = f"""
WITH st AS ({STOCK_BY_WEEK_SQL}),
t AS (SELECT SEMANA, cd_mode_come, sum(VENTAS) AS v FROM ({WEEKLY_SALES_SQL}) s GROUP BY ALL)
SELECT st.SEMANA, st.cd_mode_come, st.disponibles,
       CAST(COALESCE((SELECT sum(t.v) FROM t WHERE t.cd_mode_come = st.cd_mode_come
                       AND t.SEMANA BETWEEN st.SEMANA - 28 AND st.SEMANA - 7), 0) AS BIGINT) AS sales_4w,
       st.disponibles / (NULLIF(CAST(COALESCE((SELECT sum(t.v) FROM t WHERE t.cd_mode_come = st.cd_mode_come
                       AND t.SEMANA BETWEEN st.SEMANA - 28 AND st.SEMANA - 7), 0) AS DOUBLE), 0) / 4.0)
         AS weeks_of_supply
FROM st
"""

UNMATCHED_QUOTE_MODELS_SQL = """
SELECT cd_mode_come, COUNT(*) AS n_quotes, min(CAST(fe_grab_pros AS DATE)) AS first_quote_day,
       max(CAST(fe_grab_pros AS DATE)) AS last_quote_day
FROM quote_requests q
WHERE cd_mode_come IS NOT NULL
  AND cd_mode_come NOT IN (SELECT cd_mode_come FROM vehicle_orders WHERE cd_mode_come IS NOT NULL)
GROUP BY ALL
"""

BRANCH_WEEKLY_ORDERS_SQL = """
SELECT CAST(date_trunc('week', fe_pedi_cli) AS DATE) AS SEMANA, cd_sucu, cd_mode_come,
       COUNT(*) AS n_rows, COUNT(DISTINCT order_id) AS n_orders
FROM vehicle_orders
WHERE fe_pedi_cli IS NOT NULL AND cd_sucu IS NOT NULL AND cd_mode_come IS NOT NULL
  AND CAST(date_trunc('week', fe_pedi_cli) AS DATE) >= DATE '2015-01-01'
GROUP BY ALL
"""

SALES_SERIES_GAPS_SQL = f"""
SELECT cd_mode_come, min(SEMANA) AS first_week, max(SEMANA) AS last_week,
       COUNT(DISTINCT SEMANA) AS n_weeks,
       CAST((max(SEMANA) - min(SEMANA)) / 7 + 1 - COUNT(DISTINCT SEMANA) AS BIGINT) AS n_gap_weeks
FROM ({WEEKLY_SALES_SQL}) s GROUP BY cd_mode_come
"""

WEEKLY_DEMAND_FUNNEL_SQL = f"""
WITH v AS (SELECT SEMANA, cd_mode_come, CAST(sum(VENTAS) AS BIGINT) AS ventas
           FROM ({WEEKLY_SALES_SQL}) s GROUP BY ALL),
c AS (SELECT SEMANA, cd_mode_come, COTIZACIONES AS cotizaciones FROM ({WEEKLY_QUOTES_SQL}) q
      WHERE SEMANA >= DATE '2015-01-01')
SELECT COALESCE(v.SEMANA, c.SEMANA) AS SEMANA, COALESCE(v.cd_mode_come, c.cd_mode_come) AS cd_mode_come,
       COALESCE(v.ventas, 0) AS ventas, COALESCE(c.cotizaciones, 0) AS cotizaciones,
       CASE WHEN COALESCE(c.cotizaciones, 0) <> 0
            THEN COALESCE(v.ventas, 0) / CAST(c.cotizaciones AS DOUBLE) END AS conversion
FROM v FULL OUTER JOIN c ON v.SEMANA = c.SEMANA AND v.cd_mode_come = c.cd_mode_come
"""

SALES_TREND_BY_BRAND_SQL = f"""
WITH t AS (SELECT SEMANA, cd_marca, cd_line_vehi, CAST(sum(VENTAS) AS BIGINT) AS ventas
           FROM ({WEEKLY_SALES_SQL}) s GROUP BY ALL)
SELECT SEMANA, cd_marca, cd_line_vehi, ventas,
       CAST(sum(ventas) OVER w AS BIGINT) AS ventas_trailing, sum(ventas) OVER w / 13.0 AS ventas_moving_avg
FROM t
WINDOW w AS (PARTITION BY cd_marca, cd_line_vehi ORDER BY SEMANA
             RANGE BETWEEN INTERVAL 84 DAYS PRECEDING AND CURRENT ROW)
"""

SALES_SEASONALITY_SQL = f"""
WITH t AS (SELECT SEMANA, cd_mode_come, sum(VENTAS) AS v FROM ({WEEKLY_SALES_SQL}) s GROUP BY ALL),
g AS (SELECT cd_mode_come, CAST(weekofyear(SEMANA) AS INTEGER) AS Semana_del_Anio,
             COUNT(*) AS n_weeks, sum(v) AS s FROM t GROUP BY ALL),
m AS (SELECT cd_mode_come, avg(v) AS model_mean FROM t GROUP BY ALL)
SELECT g.cd_mode_come, Semana_del_Anio, n_weeks, s / n_weeks AS mean_orders,
       (s / n_weeks) / model_mean AS seasonal_index
FROM g JOIN m USING (cd_mode_come)
"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH p AS (SELECT CAST(fe_grab_list AS DATE) AS fecha, cd_mode_come, avg(vl_lista) AS new_price
           FROM price_list_entries WHERE cd_mode_come IS NOT NULL AND vl_lista IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CAST(date_trunc('week', fecha) AS DATE) + 7 AS effective_week FROM (
        SELECT fecha, cd_mode_come, new_price,
               lag(fecha) OVER (PARTITION BY cd_mode_come ORDER BY fecha) AS prev_fecha,
               lag(new_price) OVER (PARTITION BY cd_mode_come ORDER BY fecha) AS prev_price FROM p)
      WHERE prev_price IS NOT NULL AND new_price <> prev_price),
t AS (SELECT SEMANA, cd_mode_come, sum(VENTAS) AS v FROM ({WEEKLY_SALES_SQL}) s GROUP BY ALL)
SELECT c.cd_mode_come, fecha, prev_fecha, effective_week, prev_price, new_price,
       (new_price - prev_price) / prev_price AS price_change,
       CASE WHEN effective_week - 28 >= h.first_week AND effective_week - 7 <= h.last_week THEN
         CAST(COALESCE((SELECT sum(v) FROM t WHERE t.cd_mode_come = c.cd_mode_come
                        AND t.SEMANA BETWEEN effective_week - 28 AND effective_week - 7), 0) AS BIGINT) END AS orders_before,
       CASE WHEN effective_week >= h.first_week AND effective_week + 21 <= h.last_week THEN
         CAST(COALESCE((SELECT sum(v) FROM t WHERE t.cd_mode_come = c.cd_mode_come
                        AND t.SEMANA BETWEEN effective_week AND effective_week + 21), 0) AS BIGINT) END AS orders_after
FROM c, (SELECT min(SEMANA) AS first_week, max(SEMANA) AS last_week FROM t) h
"""
