"""Batch-incremental maintenance of stored tables.

Orders arrive in load-time batches.  These jobs merge each batch into a
versioned table whose version tag records the last batch merged, so a stopped
job resumes exactly after its last committed batch, and a version is visible
only once complete.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.dates import as_date, date_lit, timestamp_lit
from weekcast.operators.quality import ORDER_COLUMNS
from weekcast.operators.weekly import WEEKLY_SALES_SQL, weekly_sales
from weekcast.sources.stored import VersionedTable
from weekcast.sources.tables import SALES_KEYS, WEEK


def load_batches(orders: DataFrame, months: int = 12) -> list[tuple[dt.datetime, dt.datetime]]:
    """Load-time windows [start, end) of ``months`` calendar months covering every order row."""
    lo, hi = orders.agg(F.min("fe_carga"), F.max("fe_carga")).first()
    if lo is None:
        return []
    bounds = []
    start = dt.datetime(lo.year, 1, 1)
    while start <= hi:
        m = start.month - 1 + months
        end = dt.datetime(start.year + m // 12, m % 12 + 1, 1)
        bounds.append((start, end))
        start = end
    return bounds


def in_load_window(orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return orders.where((F.col("fe_carga") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("fe_carga") < F.lit(end).cast("timestamp_ntz")))


def add_counts(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Weekly sales counts plus a batch's counts, key by key."""
    if current is None:
        return delta
    both = current.withColumnRenamed("VENTAS", "_old").join(
        delta.withColumnRenamed("VENTAS", "_new"), SALES_KEYS, "full_outer")
    return both.select(*SALES_KEYS, (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0)))
                       .cast("bigint").alias("VENTAS"))


def weekly_sales_incremental(spark: SparkSession, orders: DataFrame, table_path: str,
                             batches: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Merge the weekly counts of each load batch into the stored weekly sales table.

    The table's latest version tag is the index of the last merged batch; a rerun
    starts at the next one, so no batch is lost or counted twice.
    """
    table = VersionedTable(spark, table_path)
    done = int(table.tag()) if table.tag() is not None else -1
    for i, (start, end) in enumerate(batches):
        if i <= done:
            continue
        delta = weekly_sales(in_load_window(orders, start, end))
        table.commit(add_counts(table.read(), delta),
                     tag=str(i))
    return table.read()


def weekly_sales_backfill(spark: SparkSession, orders: DataFrame, table_path: str, load_time: dt.datetime,
                          from_week: dt.date | str, to_week: dt.date | str) -> DataFrame:
    """Rebuild the stored weekly sales for weeks in [from_week, to_week) from all orders.

    The table is first built (if empty) from orders loaded before ``load_time``.
    The rebuild writes a whole new version: earlier rows outside the range,
    recomputed rows inside it, so readers see old or new weeks, never a mix.
    """
    from_week, to_week = as_date(from_week), as_date(to_week)
    table = VersionedTable(spark, table_path)
    if table.latest() is None:
        before = orders.where(F.col("fe_carga") < F.lit(load_time).cast("timestamp_ntz"))
        table.commit(weekly_sales(before), tag="initial")
    in_range = (F.col(WEEK) >= date_lit(from_week)) & (F.col(WEEK) < date_lit(to_week))
    # Orders of the range, filtered on the raw day so the scan skips the rest.
    raw = orders.where((F.col("fe_pedi_cli") >= timestamp_lit(from_week))
                       & (F.col("fe_pedi_cli") < timestamp_lit(to_week + dt.timedelta(days=7))))
    rebuilt = weekly_sales(raw).where(in_range)
    kept = table.read().where(~in_range)
    table.commit(kept.unionByName(rebuilt), tag=f"backfill {from_week} {to_week}")
    return table.read()


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row with the greatest load time per order number (copies sharing it are identical)."""
    latest = rows.groupBy("order_id").agg(F.max_by(F.struct(*ORDER_COLUMNS), F.col("fe_carga")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in ORDER_COLUMNS])


# Buckets of the stored current-state order table.  Each version is written
# bucketed and sorted by order_id, so a merge reads the stored side bucket by
# bucket, already partitioned: only the batch is shuffled, never the table.
# The count is fixed when the table is first written (at least MIN_BUCKETS,
# one per BUCKET_ROWS of input) and kept in the table folder, since reading a
# version with another count would pair the wrong buckets.  One task sorts a
# bucket, and file sizes say little about that: orders compress twentyfold.
MIN_BUCKETS = 8
BUCKET_ROWS = 1_000_000


def buckets_for(input_rows: int) -> int:
    """Bucket count for a current-state table built from ``input_rows`` orders."""
    return max(MIN_BUCKETS, -(-input_rows // BUCKET_ROWS))


def _table_buckets(table: VersionedTable, proposed: int) -> int:
    """The table's bucket count: the stored one, or ``proposed`` recorded for a new table."""
    marker = f"{table.path}/_buckets"
    stored = table.fs.read_text(marker)
    if stored is not None:
        return int(stored.strip())
    if table.latest() is not None:
        raise RuntimeError(f"{table.path} has versions but no bucket count")
    table.fs.mkdirs(table.path)
    table.fs.write_text(marker, str(proposed))
    return proposed


def _bucketed(spark: SparkSession, path: str, schema, buckets: int) -> tuple[str, DataFrame]:
    """The order-table version at ``path`` read as a bucketed table under a fresh catalog name."""
    name = f"weekcast_orders_{uuid.uuid4().hex[:16]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return name, spark.table(name)


def _write_bucketed(spark: SparkSession, df: DataFrame, path: str, buckets: int) -> None:
    name = f"weekcast_orders_{uuid.uuid4().hex[:16]}"
    try:
        (df.write.bucketBy(buckets, "order_id").sortBy("order_id").format("parquet")
         .option("path", path).mode("error").saveAsTable(name))
    finally:
        # The table is external (it has a path): dropping it removes only the catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def merge_latest(spark: SparkSession, table_path: str, batch: DataFrame, tag: str | None = None,
                 buckets: int = MIN_BUCKETS) -> DataFrame:
    """Upsert a batch of orders into the current-state table; merging it again changes nothing.

    The batch is reduced to its latest row per order (combined map-side) and
    full-outer-joined with the stored table on order_id; the later load wins,
    and equal load times mean identical rows.  Rows without an order number,
    which a join cannot match, are merged apart by grouping.  ``buckets``
    applies only when the table is new; an existing table keeps its count.
    """
    table = VersionedTable(spark, table_path)
    buckets = _table_buckets(table, buckets)
    fresh = latest_versions(batch.select(*ORDER_COLUMNS))
    version = table.latest()
    names = []
    try:
        if version is None:
            merged = fresh.repartition(buckets, "order_id")  # as the buckets are, so each becomes one file
        else:
            name, current = _bucketed(spark, table.version_path(version), fresh.schema, buckets)
            names.append(name)
            keyed = F.col("order_id").isNotNull()
            c, b = current.where(keyed).alias("c"), fresh.where(keyed).alias("b")
            take_batch = F.col("c.order_id").isNull() | (
                F.col("b.order_id").isNotNull() & (F.col("b.fe_carga") > F.col("c.fe_carga")))
            joined = c.join(b, F.col("c.order_id") == F.col("b.order_id"), "full_outer").select(
                *[F.when(take_batch, F.col(f"b.{k}")).otherwise(F.col(f"c.{k}")).alias(k) for k in ORDER_COLUMNS])
            unkeyed = latest_versions(current.where(~keyed).unionByName(fresh.where(~keyed)))
            merged = joined.unionByName(unkeyed)
        table.commit(merged, tag=tag, writer=lambda df, path: _write_bucketed(spark, df, path, buckets))
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    return table.read()


def order_latest_version(spark: SparkSession, orders: DataFrame, table_path: str,
                         batches: list[tuple[dt.datetime, dt.datetime]],
                         buckets: int = MIN_BUCKETS) -> DataFrame:
    """Merge every load batch into the current-state order table, resuming after the last merged one."""
    table = VersionedTable(spark, table_path)
    done = int(table.tag()) if table.tag() is not None else -1
    for i, (start, end) in enumerate(batches):
        if i > done:
            merge_latest(spark, table_path, in_load_window(orders, start, end), tag=str(i), buckets=buckets)
    return table.read()


# Reference SQL (DuckDB) for the stored tables these jobs maintain.
ORDER_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fe_carga DESC) AS rn FROM vehicle_orders) t
WHERE rn = 1
"""

# The backfill with its default parameters: weeks from 2024-07-01 up to
# 2025-01-06 rebuilt from all orders, other weeks from orders loaded before 2025.
WEEKLY_SALES_BACKFILL_SQL = f"""
WITH fresh AS ({WEEKLY_SALES_SQL}),
early AS (
  SELECT CAST(date_trunc('week', fe_pedi_cli) AS DATE) AS SEMANA, cd_mode_come, cd_cia,
         cd_uneg_cont, cd_marca, cd_line_vehi, COUNT(*) AS VENTAS
  FROM vehicle_orders
  WHERE fe_carga < TIMESTAMP '2025-01-01 00:00:00'
    AND fe_pedi_cli IS NOT NULL AND cd_mode_come IS NOT NULL AND cd_cia IS NOT NULL
    AND cd_uneg_cont IS NOT NULL AND cd_marca IS NOT NULL AND cd_line_vehi IS NOT NULL
    AND CAST(date_trunc('week', fe_pedi_cli) AS DATE) >= DATE '2015-01-01'
  GROUP BY ALL)
SELECT * FROM early WHERE NOT (SEMANA >= DATE '2024-07-01' AND SEMANA < DATE '2025-01-06')
UNION ALL
SELECT * FROM fresh WHERE SEMANA >= DATE '2024-07-01' AND SEMANA < DATE '2025-01-06'
"""
