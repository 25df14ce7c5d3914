"""Streaming and batch-incremental jobs: same final tables as the batch jobs, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from weekcast import jobs
from weekcast.operators import incremental as INC
from weekcast.operators import quality
from weekcast.operators import weekly as W
from weekcast.sources import tables as T
from weekcast.sources.stored import VersionedTable
from weekcast.streaming import feeds
from weekcast.streaming.upsert import upsert_keys


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_feed(df, order_col, folder, n_files):
    """Write a table as n files in load order, as a landing folder would receive it."""
    ranked = df.withColumn("_part", F.ntile(n_files).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, n_files + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/batch={i:03d}")
    return [f"{folder}/batch={i:03d}" for i in range(1, n_files + 1)]


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="weekcast-stream-")


def _landing(parts, folder, upto):
    """A landing folder holding the first ``upto`` files of the feed."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        src = next(f for f in os.listdir(p) if f.endswith(".parquet"))
        dst = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(os.path.join(p, src), dst)


def test_weekly_sales_stream_restart(spark, scratch):
    orders = T.read_orders(spark, data_dir("odd"))
    parts = _split_feed(orders, "fe_carga", f"{scratch}/orders_feed", 4)
    landing, root = f"{scratch}/orders_landing", f"{scratch}/weekly_sales_stream"
    _landing(parts, landing, 2)
    feeds.weekly_sales_stream(spark, landing, root)
    _landing(parts, landing, 4)
    feeds.weekly_sales_stream(spark, landing, root)
    feeds.weekly_sales_stream(spark, landing, root)
    _same(VersionedTable(spark, f"{root}/table").read(), W.weekly_sales(orders))


def test_order_dedup_stream_restart(spark, scratch):
    orders = T.read_orders(spark, data_dir("odd"))
    parts = _split_feed(orders, "fe_carga", f"{scratch}/dedup_feed", 3)
    landing, root = f"{scratch}/dedup_landing", f"{scratch}/dedup"
    _landing(parts, landing, 1)
    feeds.order_dedup_stream(spark, landing, root)
    _landing(parts, landing, 3)
    out = feeds.order_dedup_stream(spark, landing, root)
    _same(out, orders.distinct())


def test_stock_and_quote_streams(spark, scratch):
    base = data_dir("odd")
    stock, quotes = T.read_stock(spark, base), T.read_quotes(spark, base)
    s_parts = _split_feed(stock, "SEMANA", f"{scratch}/stock_feed", 3)
    _landing(s_parts, f"{scratch}/stock_landing", 3)
    feeds.stock_by_week_stream(spark, f"{scratch}/stock_landing", f"{scratch}/stock")
    _same(VersionedTable(spark, f"{scratch}/stock/table").read().select("SEMANA", "cd_mode_come", "n_rows", "disponibles"),
          W.stock_by_week(stock))
    q_parts = _split_feed(quotes, "fe_grab_pros", f"{scratch}/quote_feed", 3)
    _landing(q_parts, f"{scratch}/quote_landing", 3)
    feeds.weekly_quotes_stream(spark, f"{scratch}/quote_landing", f"{scratch}/quotes")
    _same(VersionedTable(spark, f"{scratch}/quotes/table").read(), W.weekly_quotes(quotes))
    flagged = feeds.quote_double_submission_stream(spark, f"{scratch}/quote_landing", f"{scratch}/doubles")
    _same(flagged, quality.quote_double_submissions(quotes))


def test_replayed_batch_is_not_merged_twice(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/replay")
    batch = spark.createDataFrame([("a", 1)], "k string, n long")
    upsert_keys(table, batch, ["k"], 0)
    upsert_keys(table, spark.createDataFrame([("a", 5)], "k string, n long"), ["k"], 0)
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_incremental_resumes_after_last_batch(spark, scratch):
    orders = T.read_orders(spark, data_dir("sf0.001"))
    batches = INC.load_batches(orders)
    path = f"{scratch}/incremental"
    INC.weekly_sales_incremental(spark, orders, path, batches[:3])
    assert VersionedTable(spark, path).tag() == "2"
    out = INC.weekly_sales_incremental(spark, orders, path, batches)
    out = INC.weekly_sales_incremental(spark, orders, path, batches)
    _same(out, W.weekly_sales(orders))


def test_latest_version_is_idempotent(spark, scratch):
    orders = T.read_orders(spark, data_dir("odd"))
    path = f"{scratch}/latest"
    first = INC.merge_latest(spark, path, orders)
    again = INC.merge_latest(spark, path, orders.orderBy(F.rand(3)))
    _same(first, again)
    assert first.count() == orders.select("order_id").distinct().count()


def test_latest_version_merges_batches_in_any_order(spark, scratch):
    """Made-up orders: corrections, exact copies and rows without an order number, merged out of order."""
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    cols = "order_id bigint, fe_pedi_cli timestamp_ntz, cd_mode_come string, cd_cia string, " \
           "cd_uneg_cont string, cd_sucu string, cd_marca string, cd_line_vehi string, " \
           "tx_observacion string, fe_carga timestamp_ntz"

    def row(oid, branch, minutes):
        return (oid, t0, "M1", "C", "U", branch, "B", "L", None, t0 + dt.timedelta(minutes=minutes))

    batches = [
        [row(1, "s1", 0), row(2, "s1", 0), row(None, "s1", 0)],
        [row(1, "s2", 10), row(1, "s2", 10), row(3, "s1", 10), row(None, "s3", 10)],
        [row(2, "s4", 20), row(4, "s1", 20)],
    ]
    frames = [spark.createDataFrame(b, cols) for b in batches]
    path = f"{scratch}/latest-any-order"
    for i in (2, 0, 1, 0):
        out = INC.merge_latest(spark, path, frames[i])
    got = {r["order_id"]: r["cd_sucu"] for r in out.collect()}
    assert got == {1: "s2", 2: "s4", 3: "s1", 4: "s1", None: "s3"}
    assert out.count() == 5


def test_latest_version_keeps_its_bucket_count(spark, scratch):
    orders = T.read_orders(spark, data_dir("sf0.001"))
    batches = INC.load_batches(orders)
    path = f"{scratch}/latest-buckets"
    INC.merge_latest(spark, path, INC.in_load_window(orders, *batches[0]), buckets=5)
    for start, end in batches[1:]:
        out = INC.merge_latest(spark, path, INC.in_load_window(orders, start, end), buckets=11)
    table = VersionedTable(spark, path)
    assert table.fs.read_text(f"{path}/_buckets") == "5"
    files = [n for n in os.listdir(table.version_path(table.latest())) if n.endswith(".parquet")]
    assert len({n.rsplit("_", 1)[-1].split(".")[0] for n in files}) <= 5
    _same(out, INC.latest_versions(orders))


def test_buckets_hold_a_bounded_number_of_orders():
    assert INC.buckets_for(1000) == INC.MIN_BUCKETS
    assert all(rows / INC.buckets_for(rows) <= 1_000_000 for rows in (10**7, 10**8 + 1, 10**9))


def test_first_version_has_one_file_per_bucket(spark, scratch):
    path = f"{scratch}/latest-files"
    INC.merge_latest(spark, path, T.read_orders(spark, data_dir("sf0.001")), buckets=9)
    table = VersionedTable(spark, path)
    assert sum(n.endswith(".parquet") for n in os.listdir(table.version_path(table.latest()))) == 9


def test_double_submissions_hold_few_batches_at_a_time():
    """Six made-up batches of the same quote, a minute apart: earlier ones are let go while later ones arrive."""
    import weakref
    from types import SimpleNamespace

    import pandas as pd
    alive = []

    def batches():
        for i in range(6):
            quote = {c: ["x"] for c in quality.QUOTE_CONTENT} | {"quote_id": [i], "fe_grab_pros": [pd.Timestamp(2024, 5, 6, 8, i)]}
            batch = pd.DataFrame(quote)
            alive.append(weakref.ref(batch))
            yield batch
            del batch
            assert sum(ref() is not None for ref in alive) <= 2

    state = SimpleNamespace(hasTimedOut=False, exists=False, update=lambda _: None, setTimeoutTimestamp=lambda _: None, getCurrentWatermarkMs=lambda: 0)
    (found,) = feeds._flag_repeats(120)((0,), batches(), state)
    assert found["earlier_quote_id"].tolist() == [0, 1, 2, 3, 4]


def test_double_submission_stream_across_files(spark, scratch):
    """Made-up quotes in time order over three files, with repeats that straddle file boundaries."""
    import datetime as dt
    import random
    from test_quality import brute_double_submissions
    rng = random.Random(9)
    t = dt.datetime(2024, 5, 6, 8, 0, 0)
    rows = []
    for i in range(300):
        t += dt.timedelta(seconds=rng.choice([0, 5, 30, 90, 150]))
        content = (rng.choice(["001", "002"]), "VN", "S001", rng.choice(["V1", "V2", None]), "ZPT", "SUV",
                   rng.choice(["A", "B", None]))
        rows.append((20_000 + i, t, *content))
    schema = T.QUOTES_SCHEMA
    ordered = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in rows]
    df = spark.createDataFrame(ordered, schema)
    parts = _split_feed(df, "fe_grab_pros", f"{scratch}/dq_feed", 3)
    landing, root = f"{scratch}/dq_landing", f"{scratch}/dq"
    _landing(parts, landing, 2)
    feeds.quote_double_submission_stream(spark, landing, root)
    _landing(parts, landing, 3)
    out = feeds.quote_double_submission_stream(spark, landing, root)
    got = {r["quote_id"]: (r["earlier_quote_id"], r["seconds_apart"]) for r in out.collect()}
    assert len(got) == out.count()
    # quote_requests column order: id, time, cia, unit, branch, seller, brand, line, model.
    want = brute_double_submissions(rows)
    assert got == want and len(want) > 20


def test_feeds_stored_as_folders_equal_their_batch_jobs(spark, scratch):
    """Tables written by Spark are folders of part files; the streams read them whole."""
    base = f"{scratch}/folders"
    for table, read in ((T.ORDERS, T.read_orders), (T.QUOTES, T.read_quotes), (T.STOCK, T.read_stock)):
        read(spark, data_dir("sf0.001")).repartition(3).write.parquet(f"{base}/{table}.parquet")
    for stream, batch in ((jobs.weekly_quotes_stream, jobs.weekly_quotes), (jobs.stock_by_week_stream, jobs.stock_by_week),
                          (jobs.quote_double_submission_stream, jobs.quote_double_submissions)):
        _same(stream(spark, base, f"{scratch}/out-{stream.__name__}"), batch(spark, base))
    _same(jobs.weekly_sales_stream(spark, base), W.weekly_sales(T.read_orders(spark, base)))
    _same(jobs.order_dedup_stream(spark, base), T.read_orders(spark, base).distinct())


def test_order_dedup_keeps_rows_of_files_that_come_late(spark, scratch):
    orders = T.read_orders(spark, data_dir("sf0.001"))
    parts = _split_feed(orders, "fe_carga", f"{scratch}/late_feed", 5)
    landing, root = f"{scratch}/late_landing", f"{scratch}/late"
    _landing(parts, landing, 5)
    for age, name in enumerate(sorted(os.listdir(landing))):
        os.utime(f"{landing}/{name}", (1_700_000_000 - 3600 * age,) * 2)
    _same(feeds.order_dedup_stream(spark, landing, root), orders.distinct())
