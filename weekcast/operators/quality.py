"""Data-quality reports over the raw inputs.

Each report names the rows that the weekly tables drop, repeat or silently
treat in a special way: missing codes, re-delivered and corrected orders,
restated stock, misdated stock, rate weeks with several observations, codes
stored in several spellings, and quotes submitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import day_distance, day_of, is_monday_midnight, week_of
from weekcast.operators.weekly import WEEKLY_SALES_SQL
from weekcast.sources.tables import ATTRIBUTES, MODEL, ORDERS_SCHEMA, WEEK, name_rate_columns

ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
# Grouping fields of the weekly sales count, in the order a missing one is reported.
SALES_FIELDS = ["fe_pedi_cli", MODEL, *ATTRIBUTES]
# Quote columns that make up its content (all but the number and the time).
QUOTE_CONTENT = ["cd_cia", "cd_uneg_cont", "cd_sucu", "cd_cope", "cd_marca", "cd_line_vehi", MODEL]
DOUBLE_SUBMISSION_SECONDS = 120


def quarantine_null_keys(orders: DataFrame) -> DataFrame:
    """Order rows that weekly counting drops for a missing grouping field, with that field."""
    first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in SALES_FIELDS])
    return orders.select(*ORDER_COLUMNS, first_null.alias("null_column")).where(
        F.col("null_column").isNotNull()
    )


def row_fingerprint(cols: list[str]) -> F.Column:
    """A 96-bit fingerprint of a row, NULL-aware, so copies can be told apart without shuffling text."""
    parts = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
    return F.concat_ws(":", F.xxhash64(*parts).cast("string"), F.hash(*parts).cast("string"))


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order numbers delivered more than once; identical when every copy is the same row.

    Versions are told apart by a fingerprint of all ten columns, so the free
    text never crosses the network; both aggregations combine map-side.
    """
    versions = orders.groupBy("order_id", row_fingerprint(ORDER_COLUMNS).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("fe_carga").alias("_first"), F.max("fe_carga").alias("_last")
    )
    return (
        versions.groupBy("order_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
             F.min("_first").alias("first_load"), F.max("_last").alias("last_load"))
        .where(F.col("n_rows") > 1)
        .withColumn("identical", F.col("n_versions") == 1)
    )


def stock_duplicates(stock: DataFrame) -> DataFrame:
    """(week, model) stock pairs with more than one row, and how their values differ."""
    value_key = F.when(F.col("disponibles").isNull(), F.lit("null")).otherwise(
        F.col("disponibles").cast("string"))
    return (
        stock.groupBy(WEEK, MODEL)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(value_key).alias("n_values"),
             F.min("disponibles").alias("min_value"), F.max("disponibles").alias("max_value"))
        .where(F.col("n_rows") > 1)
    )


def availability_misaligned(stock: DataFrame) -> DataFrame:
    """Stock rows not dated a Monday at midnight, with the Monday they belong to."""
    return stock.where(~is_monday_midnight(WEEK)).select(
        WEEK, MODEL, "disponibles", week_of(WEEK).alias("monday"))


def rate_sheet_report(rate_sheet: DataFrame) -> DataFrame:
    """Per week, rate observations in the sheet and how many carry a consumer rate."""
    named = name_rate_columns(rate_sheet)
    has_rate = F.col("consumo").isNotNull() & ~F.isnan(F.col("consumo"))
    return (
        named.where(F.col("periodo").isNotNull())
        .groupBy(week_of("periodo").alias(WEEK))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count(F.when(has_rate, F.lit(1))).alias("n_consumo"))
    )


def model_attribute_conflicts(sales: DataFrame) -> DataFrame:
    """Models sold under more than one company, unit, brand or line combination."""
    combos = sales.select(MODEL, *ATTRIBUTES).distinct().groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("n_combinations"))
    weeks = (
        sales.groupBy(MODEL, WEEK).agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(MODEL)
        .agg(F.count(F.lit(1)).alias("n_weeks"),
             F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("n_multi_weeks"))
    )
    return combos.where(F.col("n_combinations") > 1).join(weeks, MODEL).select(
        MODEL, "n_combinations", "n_weeks", "n_multi_weeks")


def model_codes(*tables: DataFrame) -> DataFrame:
    """Non-NULL model codes of several tables with their row counts, summed per code."""
    counted = [t.where(F.col(MODEL).isNotNull()).groupBy(MODEL).agg(F.count(F.lit(1)).alias("n"))
               for t in tables]
    union = counted[0]
    for t in counted[1:]:
        union = union.unionByName(t)
    return union.groupBy(MODEL).agg(F.sum("n").alias("n"))


def model_code_variants(*tables: DataFrame) -> DataFrame:
    """Codes stored in several spellings that differ only by case or surrounding blanks."""
    norm = F.upper(F.btrim(F.col(MODEL), F.lit(" ")))
    return (
        model_codes(*tables)
        .groupBy(norm.alias("norm_code"))
        .agg(F.sort_array(F.collect_list(MODEL)).alias("variants"),
             F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .drop("_k")
    )


def late_arrivals(orders: DataFrame) -> DataFrame:
    """How late order rows load relative to their order day, per order week."""
    delay = day_distance(day_of("fe_carga"), day_of("fe_pedi_cli"))
    return (
        orders.where(F.col("fe_pedi_cli").isNotNull())
        .select(week_of("fe_pedi_cli").alias(WEEK), delay.alias("_delay"))
        .groupBy(WEEK)
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count(F.when(F.col("_delay") > 7, F.lit(1))).alias("n_late"),
             F.max("_delay").cast("int").alias("max_delay_days"))
    )


def quote_double_submissions(quotes: DataFrame,
                             window_seconds: int = DOUBLE_SUBMISSION_SECONDS) -> DataFrame:
    """Quotes with an earlier same-content quote at most ``window_seconds`` before.

    Order is by (time, quote number).  A quote's partner is the latest earlier
    same-content quote, which can only lie in its own time bucket of
    ``window_seconds`` or the one before.  Each quote is therefore placed in its
    own bucket and copied into the next, and the window runs per (content,
    bucket): a content group that holds a large share of all quotes is spread
    over many tasks instead of one.
    """
    micros = F.unix_micros(F.col("fe_grab_pros").cast("timestamp"))
    width = window_seconds * 1_000_000
    base = quotes.select("quote_id", "fe_grab_pros", *QUOTE_CONTENT,
                         micros.alias("_us"), F.floor(micros / F.lit(width)).alias("_bucket0"))
    spread = base.select("*", F.explode(F.array(
        F.struct(F.col("_bucket0").alias("_bucket"), F.lit(True).alias("_own")),
        F.struct((F.col("_bucket0") + 1).alias("_bucket"), F.lit(False).alias("_own")),
    )).alias("_b")).select("*", "_b._bucket", "_b._own")
    w = Window.partitionBy(*QUOTE_CONTENT, "_bucket").orderBy("_us", "quote_id")
    flagged = spread.select(
        "quote_id", "_own", "_us",
        F.lag("quote_id").over(w).alias("earlier_quote_id"),
        F.lag("_us").over(w).alias("_prev_us"),
    )
    return flagged.where(
        F.col("_own") & F.col("_prev_us").isNotNull()
        & (F.col("_us") - F.col("_prev_us") <= F.lit(width))
    ).select("quote_id", "earlier_quote_id",
             ((F.col("_us") - F.col("_prev_us")) / F.lit(1_000_000.0)).alias("seconds_apart"))


# Reference SQL (DuckDB) for the quality reports.
QUARANTINE_NULL_KEYS_SQL = """
SELECT *, CASE WHEN fe_pedi_cli IS NULL THEN 'fe_pedi_cli' WHEN cd_mode_come IS NULL THEN 'cd_mode_come'
               WHEN cd_cia IS NULL THEN 'cd_cia' WHEN cd_uneg_cont IS NULL THEN 'cd_uneg_cont'
               WHEN cd_marca IS NULL THEN 'cd_marca' WHEN cd_line_vehi IS NULL THEN 'cd_line_vehi' END AS null_column
FROM vehicle_orders
WHERE fe_pedi_cli IS NULL OR cd_mode_come IS NULL OR cd_cia IS NULL OR cd_uneg_cont IS NULL
   OR cd_marca IS NULL OR cd_line_vehi IS NULL
"""

DUPLICATE_ORDERS_SQL = """
WITH v AS (SELECT order_id, COUNT(*) AS n FROM vehicle_orders GROUP BY ALL),
d AS (SELECT order_id, COUNT(*) AS k FROM (SELECT DISTINCT * FROM vehicle_orders) x GROUP BY order_id),
l AS (SELECT order_id, min(fe_carga) AS first_load, max(fe_carga) AS last_load FROM vehicle_orders GROUP BY order_id)
SELECT v.order_id, v.n AS n_rows, d.k AS n_versions, l.first_load, l.last_load, d.k = 1 AS identical
FROM v JOIN d USING (order_id) JOIN l USING (order_id) WHERE v.n > 1
"""

STOCK_DUPLICATES_SQL = """
SELECT SEMANA, cd_mode_come, COUNT(*) AS n_rows,
       COUNT(DISTINCT COALESCE(CAST(disponibles AS VARCHAR), 'null')) AS n_values,
       min(disponibles) AS min_value, max(disponibles) AS max_value
FROM stock_weekly GROUP BY ALL HAVING COUNT(*) > 1
"""

AVAILABILITY_MISALIGNED_SQL = """
SELECT SEMANA, cd_mode_come, disponibles, CAST(date_trunc('week', SEMANA) AS DATE) AS monday
FROM stock_weekly
WHERE NOT (isodow(SEMANA) = 1 AND SEMANA = CAST(CAST(SEMANA AS DATE) AS TIMESTAMP))
"""

RATE_SHEET_REPORT_SQL = """
SELECT CAST(date_trunc('week', periodo) AS DATE) AS SEMANA, COUNT(*) AS n_rows,
       COUNT(CASE WHEN consumo IS NOT NULL AND NOT isnan(consumo) THEN 1 END) AS n_consumo
FROM credit_rates WHERE periodo IS NOT NULL GROUP BY ALL
"""

MODEL_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH s AS ({WEEKLY_SALES_SQL}),
c AS (SELECT cd_mode_come, COUNT(*) AS n_combinations
      FROM (SELECT DISTINCT cd_mode_come, cd_cia, cd_uneg_cont, cd_marca, cd_line_vehi FROM s) x
      GROUP BY cd_mode_come),
w AS (SELECT cd_mode_come, COUNT(*) AS n_weeks, COUNT(CASE WHEN r > 1 THEN 1 END) AS n_multi_weeks
      FROM (SELECT cd_mode_come, SEMANA, COUNT(*) AS r FROM s GROUP BY ALL) y GROUP BY cd_mode_come)
SELECT c.cd_mode_come, c.n_combinations, w.n_weeks, w.n_multi_weeks
FROM c JOIN w USING (cd_mode_come) WHERE c.n_combinations > 1
"""

MODEL_CODE_VARIANTS_SQL = """
WITH codes AS (
  SELECT cd_mode_come FROM vehicle_orders UNION ALL SELECT cd_mode_come FROM quote_requests
  UNION ALL SELECT cd_mode_come FROM price_list_entries UNION ALL SELECT cd_mode_come FROM stock_weekly),
c AS (SELECT cd_mode_come, COUNT(*) AS n FROM codes WHERE cd_mode_come IS NOT NULL GROUP BY ALL)
SELECT upper(trim(cd_mode_come, ' ')) AS norm_code, list_sort(list(cd_mode_come)) AS variants,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM c GROUP BY 1 HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_trunc('week', fe_pedi_cli) AS DATE) AS SEMANA, COUNT(*) AS n_rows,
       COUNT(CASE WHEN CAST(fe_carga AS DATE) - CAST(fe_pedi_cli AS DATE) > 7 THEN 1 END) AS n_late,
       CAST(max(CAST(fe_carga AS DATE) - CAST(fe_pedi_cli AS DATE)) AS INTEGER) AS max_delay_days
FROM vehicle_orders WHERE fe_pedi_cli IS NOT NULL GROUP BY ALL
"""

QUOTE_DOUBLE_SUBMISSIONS_SQL = """
WITH o AS (
  SELECT quote_id, fe_grab_pros,
         lag(quote_id) OVER w AS earlier_quote_id, lag(fe_grab_pros) OVER w AS prev_ts
  FROM quote_requests
  WINDOW w AS (PARTITION BY cd_cia, cd_uneg_cont, cd_sucu, cd_cope, cd_marca, cd_line_vehi, cd_mode_come
               ORDER BY fe_grab_pros, quote_id))
SELECT quote_id, earlier_quote_id, (epoch_us(fe_grab_pros) - epoch_us(prev_ts)) / 1000000.0 AS seconds_apart
FROM o WHERE prev_ts IS NOT NULL AND epoch_us(fe_grab_pros) - epoch_us(prev_ts) <= 120000000
"""
