"""Calendar-aligned lags over the weekly panel.

For a model m, a week w with a sale and a lag k in 0..52, the lag value of a
measure is the mean of that measure over the panel rows of (m, w - 7k days),
or 0 when there are none.  Lags go by calendar distance, never by row offset:
weeks without a sale have no panel row, so ``lag(col, k)`` would be wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.sizing import broadcast_if_small
from weekcast.operators.weekly import monday_stock
from weekcast.sources.tables import ATTRIBUTES, MODEL, WEEK

# Measures in the order their lag columns appear (alphabetical).
MEASURES = ["COTIZACIONES", "DISPONIBLES", "TASA_CONSUMO", "VENTAS"]
MAX_LAG = 52
# Lags kept in the feature table per measure.  Same-week quotes and stock and
# the three most recent rates are not known when the week is forecast.
FEATURE_LAGS = {"COTIZACIONES": (1, 52), "DISPONIBLES": (1, 52),
                "TASA_CONSUMO": (3, 52), "VENTAS": (0, 52)}
# Lags kept for training: quote, stock and rate history is cut at 12 weeks.
PRUNED_LAGS = {"COTIZACIONES": (1, 12), "DISPONIBLES": (1, 12),
               "TASA_CONSUMO": (3, 12), "VENTAS": (0, 52)}


def lag_columns(lag_ranges: dict[str, tuple[int, int]] = FEATURE_LAGS) -> list[str]:
    return [f"{m}_{k}" for m in MEASURES for k in range(lag_ranges[m][0], lag_ranges[m][1] + 1)]


def enriched_panel(sales: DataFrame, quotes: DataFrame, rates: DataFrame,
                   availability: DataFrame) -> DataFrame:
    """Weekly sales rows with quotes, consumer-credit rate and stock attached.

    Left joins in this order, each gap zero-filled.  A week with several rate
    observations, or a model with several stock rows in a week, repeats the
    sales row once per match; the later averaging weighs those copies.
    """
    panel = (
        sales.join(quotes, [WEEK, MODEL], "left")
        .withColumn("COTIZACIONES", F.coalesce(F.col("COTIZACIONES"), F.lit(0).cast("bigint")))
    )
    panel = (
        panel.join(broadcast_if_small(rates), WEEK, "left")
        .withColumn("TASA_CONSUMO", F.coalesce(F.col("TASA_CONSUMO"), F.lit(0.0)))
    )
    stock = monday_stock(availability).withColumnRenamed("disponibles", "DISPONIBLES")
    panel = (
        panel.join(stock, [WEEK, MODEL], "left")
        .withColumn("DISPONIBLES", F.coalesce(F.col("DISPONIBLES"), F.lit(0.0)))
    )
    return panel.select(WEEK, MODEL, *ATTRIBUTES, "VENTAS", "COTIZACIONES", "TASA_CONSUMO", "DISPONIBLES")


def lag_pairs(panel: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Every (current, past) pair of panel rows of one model, 0..max_lag weeks apart.

    Written as an equi-join: each past row is sent to the max_lag + 1 weeks it
    can be a lag of, so no model's rows are compared all against all.
    """
    past = panel.select(
        MODEL,
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("distancia"),
        F.col(WEEK).alias("_past_week"),
        "VENTAS", "COTIZACIONES", "TASA_CONSUMO", "DISPONIBLES",
    ).withColumn(WEEK, F.date_add(F.col("_past_week"), F.col("distancia") * 7))
    current = panel.select(WEEK, MODEL, *ATTRIBUTES)
    return current.join(past, [WEEK, MODEL]).select(
        WEEK, MODEL, *ATTRIBUTES, F.col("distancia").cast("int").alias("distancia"),
        "VENTAS", "COTIZACIONES", "TASA_CONSUMO", "DISPONIBLES",
    )


def weekly_means(panel: DataFrame) -> DataFrame:
    """One row per (week, model): the mean of each measure over its panel rows.

    The distinct code combinations sold that week ride along as an array, so the
    lag table can be spread back to sales rows without another join.
    """
    return panel.groupBy(WEEK, MODEL).agg(
        *[F.avg(m).cast("double").alias(m) for m in MEASURES],
        F.collect_set(F.struct(*ATTRIBUTES)).alias("_combos"),
    )


def calendar_lags(means: DataFrame, lag_ranges: dict[str, tuple[int, int]] = FEATURE_LAGS,
                  max_lag: int = MAX_LAG) -> DataFrame:
    """Wide lag columns ``MEASURE_k`` for each (week, model) of ``means``.

    A range window over the model's weeks collects at most max_lag + 1 entries
    per row into a day -> measures map; each lag is one map lookup.  The window
    is partitioned by model, and its size per model is bounded by the number of
    weeks sold, not by raw row counts.
    """
    day = F.unix_date(F.col(WEEK))
    w = Window.partitionBy(MODEL).orderBy("_day").rangeBetween(-7 * max_lag, 0)
    with_hist = means.withColumn("_day", day).withColumn(
        "_hist",
        F.map_from_entries(F.collect_list(F.struct(F.col("_day"), F.struct(*MEASURES))).over(w)),
    )
    lag_exprs = []
    for m in MEASURES:
        lo, hi = lag_ranges[m]
        for k in range(lo, hi + 1):
            if k == 0:
                # The window always holds the current row, so lag 0 is the row's
                # own mean; reading it directly lets a query that needs no other
                # lag skip the window altogether.
                lag_exprs.append(F.coalesce(F.col(m), F.lit(0.0)).alias(f"{m}_0"))
                continue
            past = F.try_element_at(F.col("_hist"), F.col("_day") - F.lit(7 * k))
            lag_exprs.append(F.coalesce(past.getField(m), F.lit(0.0)).alias(f"{m}_{k}"))
    return with_hist.select(WEEK, MODEL, *lag_exprs, "_combos")


def long_lags(means: DataFrame, lag_ranges: dict[str, tuple[int, int]] = FEATURE_LAGS,
              max_lag: int = MAX_LAG) -> DataFrame:
    """Non-zero lag cells in long form: (week, model, measure, lag, value).

    Each (week, model) row is sent to the weeks it is a lag of and matched by
    an equi-join on the weeks that exist, then unpivoted.
    """
    targets = means.select(WEEK, MODEL)
    sent = means.select(
        MODEL, F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
        F.col(WEEK).alias("_src"), *MEASURES,
    ).withColumn(WEEK, F.date_add(F.col("_src"), F.col("lag") * 7))
    matched = targets.join(sent, [WEEK, MODEL])
    cells = matched.select(
        WEEK, MODEL, F.col("lag").cast("int").alias("lag"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                            for m in MEASURES])).alias("_cell"),
    ).select(WEEK, MODEL, "_cell.measure", "lag", "_cell.value")
    keep = None
    for m in MEASURES:
        lo, hi = lag_ranges[m]
        cond = (F.col("measure") == m) & F.col("lag").between(lo, hi)
        keep = cond if keep is None else keep | cond
    return cells.where(keep & (F.col("value") != 0))
