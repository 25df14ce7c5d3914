"""Streaming jobs over the order, quote and stock feeds.

Sources are folders (or file globs) of Parquet files with the inputs' declared
schemas; Spark takes files by modification time, ``max_files`` per micro-batch.  Every
job keeps its progress and state in a checkpoint folder, so it can be stopped
and restarted without losing or double-counting rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from weekcast.functions.dates import date_lit, is_monday_midnight, timestamp_lit, week_of
from weekcast.session import ship_packages
from weekcast.operators.quality import DOUBLE_SUBMISSION_SECONDS, ORDER_COLUMNS, QUOTE_CONTENT, row_fingerprint
from weekcast.operators.weekly import AVAILABILITY_SINCE, SALES_SINCE, zero_if_missing
from weekcast.sources.stored import Paths
from weekcast.sources.tables import (ATTRIBUTES, MODEL, ORDERS_SCHEMA, QUOTES_SCHEMA, SALES_KEYS,
                                     STOCK_SCHEMA, WEEK)
from weekcast.streaming.upsert import run_upsert_stream


def read_feed(spark: SparkSession, source: str, schema: StructType, max_files: int = 1,
              pattern: str = "*.parquet") -> DataFrame:
    """Stream the Parquet files of folder ``source`` whose names match ``pattern``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("pathGlobFilter", pattern).parquet(source))


def event_time(c: str) -> F.Column:
    """Watermarks need a TIMESTAMP; the feeds' naive times are read as UTC."""
    return F.col(c).cast("timestamp")


def weekly_sales_counts(orders: DataFrame, since: dt.date = SALES_SINCE) -> DataFrame:
    """The weekly sales count as a streaming aggregate, with no watermark.

    Orders may arrive any number of weeks late and must still be counted, so no
    week is ever closed; the state holds one counter per weekly sales row,
    which grows with weeks x code combinations, not with the order feed.
    """
    cond = F.col("fe_pedi_cli").isNotNull()
    for c in [MODEL, *ATTRIBUTES]:
        cond = cond & F.col(c).isNotNull()
    return (
        orders.where(cond)
        .select(week_of("fe_pedi_cli").alias(WEEK), MODEL, *ATTRIBUTES)
        .where(F.col(WEEK) >= date_lit(since))
        .groupBy(*SALES_KEYS).agg(F.count(F.lit(1)).alias("VENTAS"))
    )


def weekly_sales_stream(spark: SparkSession, source: str, root: str, max_files: int = 1,
                        pattern: str = "*.parquet"):
    """Keep the weekly sales table at ``root``/table current from an order feed."""
    counts = weekly_sales_counts(read_feed(spark, source, ORDERS_SCHEMA, max_files, pattern))
    return run_upsert_stream(spark, counts, SALES_KEYS, f"{root}/table", f"{root}/checkpoint")


def weekly_quotes_stream(spark: SparkSession, source: str, root: str, max_files: int = 1,
                         pattern: str = "*.parquet"):
    """Keep the weekly quote counts at ``root``/table current from a quote feed."""
    quotes = read_feed(spark, source, QUOTES_SCHEMA, max_files, pattern)
    counts = (quotes.where(F.col(MODEL).isNotNull())
              .groupBy(week_of("fe_grab_pros").alias(WEEK), MODEL)
              .agg(F.count(F.lit(1)).alias("COTIZACIONES")))
    return run_upsert_stream(spark, counts, [WEEK, MODEL], f"{root}/table", f"{root}/checkpoint")


def stock_by_week_stream(spark: SparkSession, source: str, root: str, max_files: int = 1,
                         pattern: str = "*.parquet"):
    """Keep weekly units available per model current from a stock feed, restatements averaged."""
    stock = read_feed(spark, source, STOCK_SCHEMA, max_files, pattern)
    agg = (
        stock.where((F.col(WEEK) >= timestamp_lit(AVAILABILITY_SINCE)) & is_monday_midnight(WEEK))
        .select(F.to_date(WEEK).alias(WEEK), MODEL, zero_if_missing("disponibles").alias("_d"))
        .groupBy(WEEK, MODEL)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("_d").alias("disponibles"))
    )
    return run_upsert_stream(spark, agg, [WEEK, MODEL], f"{root}/table", f"{root}/checkpoint")


def _committed(spark: SparkSession, folder: str) -> list[str]:
    fs = Paths(spark)
    return [f"{folder}/{name}" for name in fs.children(folder) if fs.exists(f"{folder}/{name}/_SUCCESS")]


def order_dedup_stream(spark: SparkSession, source: str, root: str, max_files: int = 1,
                       pattern: str = "*.parquet") -> DataFrame:
    """Drop exact re-deliveries from an order feed; add the rest to ``root``/table.

    Rows may come in any order: each micro-batch is compared with what is stored, so
    no late row is lost.  A re-delivery repeats the load time too, so only the stored
    rows of the batch's load months are read, and of those only a fingerprint.  A batch
    that runs again after a failure finds its rows stored and adds nothing.
    """
    table = f"{root}/table"

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("load_month", F.date_format("fe_carga", "yyyyMM")).withColumn(
            "fingerprint", row_fingerprint(ORDER_COLUMNS)).dropDuplicates(["load_month", "fingerprint"]).persist()
        months = [r.load_month for r in rows.select("load_month").distinct().collect()]
        stored = _committed(spark, table)
        if stored:
            known = spark.read.option("basePath", table).parquet(*stored).where(
                F.col("load_month").isin([m for m in months if m]) | F.col("load_month").isNull())
            new = rows.join(known.select("fingerprint"), "fingerprint", "left_anti")
        else:
            new = rows
        new.hint("rebalance", "load_month").write.partitionBy("load_month").parquet(f"{table}/batch={batch_id}-{uuid.uuid4().hex[:8]}")
        rows.unpersist()

    query = (read_feed(spark, source, ORDERS_SCHEMA, max_files, pattern).writeStream.foreachBatch(append)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    stored = _committed(spark, table)
    if not stored:
        return spark.createDataFrame([], ORDERS_SCHEMA)
    return spark.read.option("basePath", table).parquet(*stored).select(*ORDER_COLUMNS)


DOUBLE_SUBMISSION_SCHEMA = StructType([StructField("quote_id", LongType()),
                                       StructField("earlier_quote_id", LongType()),
                                       StructField("seconds_apart", DoubleType())])
# Per group: the latest (time, quote number) of each content seen in the last window.
_RECENT = StructType([StructField("contents", ArrayType(StringType())),
                      StructField("last_us", ArrayType(LongType())),
                      StructField("last_id", ArrayType(LongType()))])
CONTENT_GROUPS = 512


def _flag_repeats(window_seconds: int):
    width = window_seconds * 1_000_000

    def flag(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        numbers: dict[str, int] = {}  # contents by their number, so that each is held once

        def numbered(contents) -> list[int]:
            return [numbers.setdefault(c, len(numbers)) for c in contents]

        parts = []
        if state.exists:
            contents, last_us, last_id = state.get
            parts.append(pd.DataFrame({"_content": numbered(contents), "_us": list(last_us), "quote_id": list(last_id), "_new": False}))
        for pdf in batches:
            content = pdf[QUOTE_CONTENT].astype(object).where(pdf[QUOTE_CONTENT].notna(), None)
            parts.append(pd.DataFrame({
                "_content": numbered(json.dumps(list(r)) for r in content.itertuples(index=False, name=None)),
                "_us": pdf["fe_grab_pros"].astype("datetime64[us]").astype("int64").to_numpy(),
                "quote_id": pdf["quote_id"].astype("int64").to_numpy(),
                "_new": True,
            }))
        seen = pd.concat(parts, ignore_index=True)
        seen = seen.sort_values(["_content", "_us", "quote_id"], kind="mergesort").reset_index(drop=True)
        same = seen["_content"].eq(seen["_content"].shift(1))
        prev_us, prev_id = seen["_us"].shift(1), seen["quote_id"].shift(1)
        gap = seen["_us"] - prev_us
        hit = seen["_new"] & same & (gap <= width)
        latest = seen.groupby("_content", sort=False).tail(1)
        newest = int(seen["_us"].max())
        # Older entries can no longer pair with a quote of a feed read in time order.
        latest = latest[latest["_us"] >= newest - width]
        names = list(numbers)
        state.update(([names[i] for i in latest["_content"]], latest["_us"].astype("int64").tolist(),
                      latest["quote_id"].astype("int64").tolist()))
        state.setTimeoutTimestamp(max(newest // 1000 + window_seconds * 1000, state.getCurrentWatermarkMs() + 1))
        if hit.any():
            yield pd.DataFrame({"quote_id": seen.loc[hit, "quote_id"].astype("int64"),
                                "earlier_quote_id": prev_id[hit].astype("int64"),
                                "seconds_apart": (gap[hit] / 1_000_000.0).astype("float64")})

    return flag


def quote_double_submission_stream(spark: SparkSession, source: str, root: str, max_files: int = 1,
                                   window_seconds: int = DOUBLE_SUBMISSION_SECONDS,
                                   lateness: str = "10 minutes", pattern: str = "*.parquet") -> DataFrame:
    """Flag quotes repeated within ``window_seconds`` as a quote feed read in time order streams.

    Quotes are grouped by a hash of their content, which spreads a hot model over all
    ``CONTENT_GROUPS`` groups; state per group holds, for each content seen in the last
    window, its latest (time, quote number), and times out once the watermark passes it
    by the window, so state stays bounded by the quotes of the last few minutes.
    """
    ship_packages(spark, "weekcast")
    quotes = read_feed(spark, source, QUOTES_SCHEMA, max_files, pattern).withColumn(
        "_recorded", event_time("fe_grab_pros")).withColumn("_group", F.pmod(F.hash(*QUOTE_CONTENT), F.lit(CONTENT_GROUPS)))
    flagged = (
        quotes.withWatermark("_recorded", lateness)
        .groupBy("_group")
        .applyInPandasWithState(_flag_repeats(window_seconds), DOUBLE_SUBMISSION_SCHEMA, _RECENT,
                                "append", GroupStateTimeout.EventTimeTimeout)
    )
    query = (flagged.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start(f"{root}/table"))
    query.awaitTermination()
    return spark.read.schema(DOUBLE_SUBMISSION_SCHEMA).parquet(f"{root}/table")
