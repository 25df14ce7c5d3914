"""How far the predictors have moved away from the values that models were trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.dates import date_lit
from weekcast.operators import lags as L
from weekcast.plans import evaluation as EV
from weekcast.plans.features import PRUNED_FEATURES_SQL, TARGET
from weekcast.sources.tables import WEEK

DIGITS = 6  # values that agree to so many decimals count as equal


def predictor_drift(features: DataFrame, base=EV.BASE_DATE, histories=EV.HISTORIES) -> DataFrame:
    """Training and test means of every lag for each history, and the largest distance between the two distributions.

    One row per history and lag, whatever the table holds; figures without rows on
    a side they need are NULL.  Rows are counted by value once for all histories:
    each belongs to the shortest window that holds it, and longer ones add up.
    """
    starts = EV.window_starts(base, histories)
    lags = [c for c in L.lag_columns(L.PRUNED_LAGS) if c != TARGET]
    shortest = F.when(F.col(WEEK) >= date_lit(base), 0)
    for h in sorted(starts):
        shortest = shortest.when(F.col(WEEK) >= date_lit(starts[h]), h)
    cells = F.explode(F.array(*[F.struct(F.lit(c.rsplit("_", 1)[0]).alias("measure"), F.lit(int(c.rsplit("_", 1)[1])).alias("lag"), F.col(c).alias("x"))
                                for c in lags])).alias("_c")
    rows = features.select(shortest.alias("window"), cells).where("window is not null")

    def within(h: int) -> Column:
        return F.col("window") == 0 if h == 0 else F.col("window").between(1, h)

    sides = [0, *starts]
    values = rows.groupBy("_c.measure", "_c.lag", F.round("_c.x", DIGITS).alias("value")).agg(
        *[F.count(F.when(within(h), 1)).alias(f"n_{h}") for h in sides], *[F.sum(F.when(within(h), F.col("_c.x"))).alias(f"sum_{h}") for h in sides])
    one_lag = Window.partitionBy("measure", "lag")
    share = {h: F.sum(f"n_{h}").over(one_lag.orderBy("value")) / F.nullif(F.sum(f"n_{h}").over(one_lag), F.lit(0)) for h in sides}
    found = values.select("*", *[F.abs(share[h] - share[0]).alias(f"apart_{h}") for h in starts]).groupBy("measure", "lag").agg(
        *[(F.sum(f"sum_{h}") / F.nullif(F.sum(f"n_{h}"), F.lit(0))).alias(f"mean_{h}") for h in sides], *[F.max(f"apart_{h}").alias(f"drift_{h}") for h in starts])
    names = [(h, *c.rsplit("_", 1)) for h in starts for c in lags]
    every = features.sparkSession.createDataFrame([(h, m, int(k)) for h, m, k in names], "historia int, measure string, lag int")

    def of_history(name: str) -> Column:
        return F.coalesce(*[F.when(F.col("historia") == h, F.col(f"{name}_{h}")) for h in starts])

    return every.join(found, ["measure", "lag"], "left").select(
        "historia", "measure", "lag", of_history("mean").alias("mean_train"), F.col("mean_0").alias("mean_test"), of_history("drift").alias("drift"))


PREDICTOR_DRIFT_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (VENTAS_0) FROM ({PRUNED_FEATURES_SQL}))
    ON COLUMNS('^(VENTAS|COTIZACIONES|DISPONIBLES|TASA_CONSUMO)_[0-9]+$') INTO NAME name VALUE x
), sides AS (
    SELECT h AS historia, name, x, round(x, {DIGITS}) AS v, SEMANA >= DATE '{EV.BASE_DATE}' AS test
    FROM cells, range(1, 6) AS r(h)
    WHERE SEMANA >= DATE '{EV.BASE_DATE}' - to_years(h::INT)
), counted AS (
    SELECT historia, name, v, count(*) FILTER (NOT test) AS n_train, count(*) FILTER (test) AS n_test FROM sides GROUP BY ALL
), shares AS (
    SELECT historia, name,
           sum(n_train) OVER (PARTITION BY historia, name ORDER BY v) / nullif(sum(n_train) OVER (PARTITION BY historia, name), 0)
           - sum(n_test) OVER (PARTITION BY historia, name ORDER BY v) / nullif(sum(n_test) OVER (PARTITION BY historia, name), 0) AS apart
    FROM counted
), means AS (
    SELECT historia, name, avg(x) FILTER (NOT test) AS mean_train, avg(x) FILTER (test) AS mean_test FROM sides GROUP BY ALL
)
SELECT historia::INT AS historia, regexp_replace(name, '_[0-9]+$', '') AS measure, regexp_extract(name, '[0-9]+$')::INT AS lag,
       mean_train, mean_test, drift
FROM means JOIN (SELECT historia, name, max(abs(apart)) AS drift FROM shares GROUP BY ALL) USING (historia, name)
"""
