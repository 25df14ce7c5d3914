"""Data-quality reports on small made-up rows, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import random


from weekcast.operators import quality
from weekcast.sources import tables as T

d = dt.datetime


def brute_double_submissions(rows, window=120):
    """For each quote, the latest earlier same-content quote within the window (by time, then id)."""
    out = {}
    for q in rows:
        content = q[2:]
        earlier = [e for e in rows if e[2:] == content and (e[1], e[0]) < (q[1], q[0])]
        if not earlier:
            continue
        e = max(earlier, key=lambda r: (r[1], r[0]))
        gap = (q[1] - e[1]).total_seconds()
        if gap <= window:
            out[q[0]] = (e[0], gap)
    return out


def test_double_submissions_match_brute_force(spark):
    # Made-up quotes: a few content groups, NULL codes, equal times and bucket edges.
    rng = random.Random(5)
    base = d(2024, 3, 4, 9, 58, 0)
    rows = []
    for i in range(400):
        t = base + dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 119, 120, 121, 239, 240, 241]) + rng.randint(0, 900))
        content = (rng.choice(["001", None]), "VN", rng.choice(["S001", "S002"]), rng.choice(["V1", None]),
                   "ZPT", "SUV", rng.choice(["A", "A ", None]))
        rows.append((10_000 + i, t, *content))
    rows.append((1, base, *rows[0][2:]))
    rows.append((2, base, *rows[0][2:]))
    schema = "quote_id long, fe_grab_pros timestamp_ntz, cd_cia string, cd_uneg_cont string, cd_sucu string, " \
             "cd_cope string, cd_marca string, cd_line_vehi string, cd_mode_come string"
    df = spark.createDataFrame(rows, schema).select(*[f.name for f in T.QUOTES_SCHEMA.fields])
    got = {r["quote_id"]: (r["earlier_quote_id"], r["seconds_apart"])
           for r in quality.quote_double_submissions(df).collect()}
    assert got == brute_double_submissions(rows)
    assert got[2] == (1, 0.0)


def test_duplicate_orders_tell_copies_from_corrections(spark):
    # Made-up order rows: one exact re-delivery, one correction, NULLs in different places.
    base = (7, d(2023, 1, 2), "A", "001", "VN", "S1", "ZPT", "SUV", None, d(2023, 1, 3))
    rows = [base, base,
            (8, d(2023, 1, 2), "A", "001", "VN", "S1", "ZPT", "SUV", None, d(2023, 1, 3)),
            (8, d(2023, 1, 2), "B", "001", "VN", "S2", "ZPT", "SUV", None, d(2023, 2, 3)),
            (9, d(2023, 1, 2), None, "001", "VN", "S1", "ZPT", "SUV", "x", d(2023, 1, 3)),
            (9, d(2023, 1, 2), "001", None, "VN", "S1", "ZPT", "SUV", "x", d(2023, 1, 3)),
            (10, None, None, None, None, None, None, None, None, d(2023, 1, 3))]
    out = {r["order_id"]: r for r in quality.duplicate_orders(spark.createDataFrame(rows, T.ORDERS_SCHEMA)).collect()}
    assert set(out) == {7, 8, 9}
    assert (out[7]["n_rows"], out[7]["n_versions"], out[7]["identical"]) == (2, 1, True)
    assert (out[8]["n_versions"], out[8]["identical"], out[8]["last_load"]) == (2, False, d(2023, 2, 3))
    assert out[9]["n_versions"] == 2


def test_quarantine_names_first_missing_field(spark):
    rows = [(1, None, None, "001", "VN", "S1", "ZPT", "SUV", None, d(2023, 1, 3)),
            (2, d(2023, 1, 2), "A", "001", "VN", None, "ZPT", None, None, d(2023, 1, 3)),
            (3, d(2023, 1, 2), "A", "", "VN", None, "ZPT", "SUV", None, d(2023, 1, 3))]
    out = {r["order_id"]: r["null_column"]
           for r in quality.quarantine_null_keys(spark.createDataFrame(rows, T.ORDERS_SCHEMA)).collect()}
    assert out == {1: "fe_pedi_cli", 2: "cd_line_vehi"}


def test_code_variants_group_case_and_blanks_only(spark):
    codes = ["ABC1", "abc1", "ABC1 ", " ABC1", "ABC1\t", "XYZ", "XYZ"]
    orders = spark.createDataFrame([(i, None, c, None, None, None, None, None, None, d(2023, 1, 1))
                                    for i, c in enumerate(codes)], T.ORDERS_SCHEMA)
    stock = spark.createDataFrame([(d(2023, 1, 2), "abc1", 1.0)], T.STOCK_SCHEMA)
    empty_q = spark.createDataFrame([], T.QUOTES_SCHEMA)
    empty_p = spark.createDataFrame([], T.PRICES_SCHEMA)
    rows = quality.model_code_variants(orders, empty_q, empty_p, stock).collect()
    assert [(r["norm_code"], r["variants"], r["n_rows"]) for r in rows] == [
        ("ABC1", [" ABC1", "ABC1", "ABC1 ", "abc1"], 5)]
    variants = list(itertools.chain.from_iterable(r["variants"] for r in rows))
    assert len(variants) == len(set(variants))


def test_misaligned_stock_rows(spark):
    rows = [(d(2023, 1, 2), "A", 1.0), (d(2023, 1, 2, 0, 0, 1), "A", 1.0), (d(2023, 1, 8), "A", None)]
    out = quality.availability_misaligned(spark.createDataFrame(rows, T.STOCK_SCHEMA)).collect()
    assert [(r["SEMANA"], r["monday"]) for r in out] == [(d(2023, 1, 2, 0, 0, 1), dt.date(2023, 1, 2)),
                                                        (d(2023, 1, 8), dt.date(2023, 1, 2))]
    assert out[1]["disponibles"] is None
