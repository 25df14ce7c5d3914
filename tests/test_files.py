"""Feather and workbook files: exact round trips and rejected shapes."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.sql.types import StructType

from table_checks import data_dir
from weekcast.operators.weekly import weekly_sales
from weekcast.sources import files
from weekcast.sources import tables as T


def _same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feather_round_trip_with_nanoseconds(spark):
    root = tempfile.mkdtemp(prefix="weekcast-feather-")
    orders = T.read_orders(spark, data_dir("odd"))
    folder = files.write_feather_files(orders.repartition(3), root, timestamp_unit="ns")
    written = [f for f in os.listdir(folder) if f.endswith(".feather")]
    assert len(written) == 3
    assert pa.types.is_timestamp(feather.read_table(os.path.join(folder, written[0])).schema.field("fe_carga").type)
    _same(files.read_feather_folder(spark, folder, T.ORDERS_SCHEMA), orders)


def test_large_partitions_become_several_files(spark, tmp_path):
    """One task never has to hold a whole large partition, neither to write nor to read it."""
    n = 2 * files.FILE_ROWS + 10
    folder = files.write_feather_files(spark.range(n).coalesce(1), str(tmp_path))
    sizes = [feather.read_table(os.path.join(folder, f)).num_rows for f in os.listdir(folder) if f.endswith(".feather")]
    assert sum(sizes) == n and len(sizes) > 1 and max(sizes) < 1.1 * files.FILE_ROWS
    assert files.read_feather_folder(spark, folder, spark.range(1).schema).distinct().count() == n


def test_export_replaces_earlier_version(spark):
    root = tempfile.mkdtemp(prefix="weekcast-export-")
    sales = weekly_sales(T.read_orders(spark, data_dir("sf0.001")))
    files.write_feather_files(sales, root)
    files.write_feather_files(sales.limit(5), root)
    assert files.read_latest_export(spark, root, sales.schema).count() == 5


def test_times_below_a_microsecond_are_cut_off(spark, tmp_path):
    times = pa.array([1_700_000_000_123_456_789, None], pa.timestamp("ns"))
    feather.write_feather(pa.table({"at": times, "n": pa.array([1, 2])}), f"{tmp_path}/a.feather")
    got = files.read_feather_folder(spark, str(tmp_path), StructType.fromDDL("at timestamp_ntz, n bigint")).orderBy("n").collect()
    assert [r["at"] and r["at"].microsecond for r in got] == [123456, None]


def test_second_export_leaves_only_its_own_rows(spark, tmp_path):
    for n in (50, 7):
        files.write_feather_files(spark.range(n), f"{tmp_path}/export")
    assert files.read_feather_folder(spark, f"{tmp_path}/export", spark.range(1).schema).count() == 7


def test_feather_missing_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="weekcast-feather-bad-")
    table = pa.table({"order_id": [1, 2], "__index_level_0__": [0, 1]})
    feather.write_feather(table, os.path.join(folder, "a.feather"))
    with pytest.raises(Exception, match="lacks declared column"):
        files.read_feather_folder(spark, folder, T.ORDERS_SCHEMA).collect()


def _workbook(rows):
    """A one-sheet workbook with shared-string header cells (made up for the test)."""
    header = rows[0]
    shared = "".join(f"<si><t>{h}</t></si>" for h in header)
    cells = []
    for r, values in enumerate(rows, start=1):
        out = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if r == 1:
                out.append(f'<c r="{ref}" t="s"><v>{c}</v></c>')
            elif v is None:
                continue
            elif isinstance(v, dt.datetime):
                serial = (v - dt.datetime(1899, 12, 30)).total_seconds() / 86400
                out.append(f'<c r="{ref}" s="1"><v>{serial}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>'
                   '<sheet name="a" sheetId="1" r:id="rId7"/><sheet name="b" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/other.xml"/>'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{shared}</sst>")
        z.writestr("xl/worksheets/first.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
        z.writestr("xl/worksheets/other.xml", f"<worksheet {ns}><sheetData><row r=\"1\"><c r=\"A1\"><v>1</v></c>"
                   "</row></sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_read_by_position(spark):
    folder = tempfile.mkdtemp(prefix="weekcast-xlsx-")
    header = ["fecha", "a", "b", "c", "d", "e", "f"]
    with open(os.path.join(folder, "one.xlsx"), "wb") as f:
        f.write(_workbook([header, [dt.datetime(2023, 1, 6), 1.5, 2, 20.25, None, 4, 5],
                           [dt.datetime(2023, 1, 13), None, None, None, None, None, None]]))
    with open(os.path.join(folder, "two.xlsx"), "wb") as f:
        f.write(_workbook([header, [dt.datetime(2023, 1, 20), 1, 2, 22, 3, 4, 5]]))
    rows = sorted(files.read_rate_workbooks(spark, folder).collect())
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2023, 1, 6), 1.5, 2.0, 20.25, None, 4.0, 5.0),
        (dt.datetime(2023, 1, 13), None, None, None, None, None, None),
        (dt.datetime(2023, 1, 20), 1.0, 2.0, 22.0, 3.0, 4.0, 5.0)]


def test_workbook_with_six_columns_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="weekcast-xlsx-bad-")
    with open(os.path.join(folder, "bad.xlsx"), "wb") as f:
        f.write(_workbook([["a", "b", "c", "d", "e", "f"], [dt.datetime(2023, 1, 6), 1, 2, 3, 4, 5]]))
    with pytest.raises(Exception, match="expected 7"):
        files.read_rate_workbooks(spark, folder).collect()
