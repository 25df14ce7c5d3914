"""Approximate and bounded-memory summaries.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark) and quantiles use Spark's approximate percentile sketch.  Both merge
partial sketches map-side, so a hot key is summarised inside each task and only
small sketches are shuffled.  A DataSketches HLL sketch holds a short list of
hashed values while a group is small, so its size follows the group's distinct
count and its estimate is exact up to rare hash collisions; only past a few
thousand distinct values does it turn into fixed registers (8 KB at 2^14).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.operators.profiles import model_totals
from weekcast.functions.dates import week_of
from weekcast.sources.tables import MODEL, WEEK

# log2 of the register count of the distinct-count sketches once they outgrow
# their list form: 2^14 registers give a relative standard error of about
# 0.8%, so a 5% bound is six standard errors away.
DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col``; 0 when there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_distinct_sellers(quotes: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct salespeople and exact quote rows per week and model."""
    return (
        quotes.where(F.col(MODEL).isNotNull())
        .groupBy(week_of("fe_grab_pros").alias(WEEK), MODEL)
        .agg(approx_distinct("cd_cope", lg_k).alias("sellers"),
             F.count(F.lit(1)).alias("n_quotes"))
    )


def approx_models_per_week(orders: DataFrame, quotes: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct models ordered and quoted per week."""
    o = orders.where(F.col(MODEL).isNotNull() & F.col("fe_pedi_cli").isNotNull()).select(
        week_of("fe_pedi_cli").alias(WEEK), F.col(MODEL).alias("_o"), F.lit(None).cast("string").alias("_q"))
    q = quotes.where(F.col(MODEL).isNotNull()).select(
        week_of("fe_grab_pros").alias(WEEK), F.lit(None).cast("string").alias("_o"), F.col(MODEL).alias("_q"))
    return o.unionByName(q).groupBy(WEEK).agg(
        approx_distinct("_o", lg_k).alias("ordered_models"),
        approx_distinct("_q", lg_k).alias("quoted_models"))


def approx_weekly_sales_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of each model's weekly sales totals."""
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (
        model_totals(sales).groupBy(MODEL)
        .agg(F.count(F.lit(1)).alias("n_weeks"), q.alias("_q"))
        .select(MODEL, "n_weeks", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"))
    )


def heavy_models(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Models holding at least ``min_share`` of all order rows with a model code.

    One scan: per-model counts are combined map-side (memory bounded by the
    distinct codes in a task, spilling beyond it) and stored once; the total is
    read from those counts.
    """
    counts = (
        orders.where(F.col(MODEL).isNotNull()).groupBy(MODEL)
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .checkpoint()
    )
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    if total == 0:
        return counts.where(F.lit(False)).withColumn("share", F.lit(0.0))
    return counts.where(F.col("est_rows") >= F.lit(min_share * total)).withColumn(
        "share", F.col("est_rows") / F.lit(float(total)))
