"""Folders of Feather files and spreadsheet workbooks as Spark tables.

Spark has no Feather or workbook source, so files are listed and loaded with
the ``binaryFile`` source and decoded inside tasks with ``mapInArrow``: each
file is read by one task, many files spread over many tasks, and the driver
only sees file names.  Output columns follow a declared schema.

Writing goes the other way: every task writes its partition as Feather files of
about ``FILE_ROWS`` rows under a new numbered version folder, first under hidden
temporary names and then renamed to names fixed by the partition number (so a retried
task replaces its own files).  Both directions hold one batch of rows at a time.  The version counts once the driver writes its
``_SUCCESS`` marker after all tasks succeed; readers take the latest committed
version, so a failed export leaves nothing visible and a new export replaces
the old one for readers.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import re
import uuid
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow import feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekcast.session import ship_packages
from weekcast.sources.stored import Paths
from weekcast.sources.tables import RATE_COLUMNS, RATES_SCHEMA

_VERSION = re.compile(r"^v(\d{9})$")
# A file is read by one task, which holds its bytes.
FILE_ROWS = 500_000


def _arrow_fs(path: str):
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        path = re.sub(r"^file:/*", "/", path)
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def _feather_parts(content: pa.Buffer) -> Iterator[pa.Table]:
    """A Feather file's rows piece by piece; files of the first format version come whole."""
    if content[:4] == b"FEA1":
        yield feather.read_table(pa.BufferReader(content))
        return
    with pa.ipc.open_file(content) as stored:
        yield stored.schema.empty_table()
        for i in range(stored.num_record_batches):
            yield pa.Table.from_batches([stored.get_batch(i)])


def _conform(table: pa.Table, schema: pa.Schema, source: str) -> pa.Table:
    missing = [f.name for f in schema if f.name not in table.column_names]
    if missing:
        raise ValueError(f"{source} lacks declared column(s) {missing}")
    # Only times may lose precision: what lies below a microsecond is cut off.
    cols = [table.column(f.name).cast(f.type, safe=not pa.types.is_timestamp(f.type)) for f in schema]
    return pa.Table.from_arrays(cols, schema=schema)


def read_feather_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every row of every ``*.feather`` file under ``folder``, cast to ``schema``.

    Extra columns (such as a stored index) are ignored; a file lacking a declared
    column is an error.  Nanosecond timestamps are cast to microseconds.
    """
    arrow_schema = to_arrow_schema(schema, timestamp_utc=False) if _takes_tz_flag() else to_arrow_schema(schema)

    def decode(batches):
        for batch in batches:
            paths, contents = batch.column("path"), batch.column("content")
            for path, content in zip(paths.to_pylist(), contents):
                for part in _feather_parts(content.as_buffer()):
                    yield from _conform(part, arrow_schema, path).to_batches()

    ship_packages(spark, "weekcast")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.feather")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "content").mapInArrow(decode, schema)


def _takes_tz_flag() -> bool:
    import inspect
    return "timestamp_utc" in inspect.signature(to_arrow_schema).parameters


class FileVersions:
    """Numbered version folders with a commit marker, for file exports."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.fs = Paths(spark)

    def _numbers(self, committed_only: bool) -> list[int]:
        out = []
        for name in self.fs.children(self.root):
            m = _VERSION.match(name)
            if m and (not committed_only or self.fs.exists(f"{self.root}/{name}/_SUCCESS")):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest(self) -> str | None:
        done = self._numbers(True)
        return f"{self.root}/v{done[-1]:09d}" if done else None

    def new(self) -> str:
        n = max(self._numbers(False), default=0) + 1
        path = f"{self.root}/v{n:09d}"
        self.fs.mkdirs(path)
        return path

    def commit(self, path: str) -> None:
        self.fs.write_text(f"{path}/_SUCCESS", "")


# Version folders that this process has exported, by export folder.
_EXPORTED: dict[str, list[str]] = {}


def write_feather_files(df: DataFrame, root: str, timestamp_unit: str = "us") -> str:
    """Write ``df`` as Feather files, at least one per non-empty partition, into a new version under ``root``.

    Returns the committed version folder.
    """
    spark = df.sparkSession
    versions = FileVersions(spark, root)
    target = versions.new()
    arrow_schema = to_arrow_schema(df.schema, timestamp_utc=False) if _takes_tz_flag() else to_arrow_schema(df.schema)
    if timestamp_unit != "us":
        arrow_schema = pa.schema([pa.field(f.name, pa.timestamp(timestamp_unit)) if pa.types.is_timestamp(f.type)
                                  else f for f in arrow_schema])
    token = uuid.uuid4().hex[:8]

    def write(batches):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        pid, attempt = ctx.partitionId(), ctx.taskAttemptId()
        fs, base = _arrow_fs(target)
        left = (b for b in batches if b.num_rows)
        written: list[tuple[str, str, int]] = []
        for first in left:
            name = f"{pid:05d}-{len(written):05d}"
            tmp, rows = f"{base}/_tmp-{token}-{name}-{attempt}.feather", 0
            with fs.open_output_stream(tmp) as out, pa.ipc.new_file(out, arrow_schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stored:
                for batch in itertools.chain([first], left):
                    stored.write_table(pa.Table.from_batches([batch]).cast(arrow_schema))
                    rows += batch.num_rows
                    if rows >= FILE_ROWS:
                        break
            written.append((tmp, f"{base}/part-{name}.feather", rows))
        for tmp, final, rows in written:
            fs.move(tmp, final)
            yield pa.RecordBatch.from_pydict({"file": [final], "rows": [rows]})

    ship_packages(spark, "weekcast")
    df.mapInArrow(write, "file string, rows long").collect()
    versions.commit(target)
    # Earlier exports of this process give way; folders that others made are left alone.
    for old in _EXPORTED.pop(root, []):
        versions.fs.delete(old)
    _EXPORTED[root] = [target]
    return target


def read_latest_export(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    latest = FileVersions(spark, root).latest()
    if latest is None:
        return spark.createDataFrame([], schema)
    return read_feather_folder(spark, latest, schema)


# -- workbooks ----------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_cells(data: bytes) -> list[dict[int, tuple[str | None, str | None]]]:
    """Rows of a workbook's first sheet as {column index: (cell type, raw text)}."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    sheet_path = target if target.startswith("xl/") else f"xl/{target}"
    sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: dict[int, tuple[str | None, str | None]] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _col_index(ref) if ref else i
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = v.text if v is not None else None
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            if text is not None and text != "":
                cells[idx] = (kind, text)
        rows.append(cells)
    return rows


def _as_time(kind: str | None, text: str) -> dt.datetime:
    if kind in ("d", "s", "str", "inlineStr"):
        return dt.datetime.fromisoformat(text.strip())
    return _EXCEL_EPOCH + dt.timedelta(days=float(text))


def _as_float(kind: str | None, text: str) -> float:
    return float(text.strip())


def read_rate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the first sheet of every ``*.xlsx`` under ``folder`` as the seven-column rate table.

    Columns are named by position; headers and other sheets are ignored; blank
    cells are NULL; a first sheet without exactly seven columns is an error.
    """
    width = len(RATE_COLUMNS)
    arrow_schema = to_arrow_schema(RATES_SCHEMA, timestamp_utc=False) if _takes_tz_flag() else to_arrow_schema(RATES_SCHEMA)

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = first_sheet_cells(content.as_py())
                if not rows:
                    continue
                header = rows[0]
                n_cols = max(header) + 1 if header else 0
                wide = max((max(r) + 1 for r in rows if r), default=0)
                if n_cols != width or wide > width:
                    raise ValueError(f"{path}: first sheet has {max(n_cols, wide)} columns, expected {width}")
                cols: dict[str, list] = {c: [] for c in RATE_COLUMNS}
                for r in rows[1:]:
                    if not r:
                        continue
                    for i, name in enumerate(RATE_COLUMNS):
                        cell = r.get(i)
                        if cell is None:
                            cols[name].append(None)
                        elif i == 0:
                            cols[name].append(_as_time(*cell))
                        else:
                            cols[name].append(_as_float(*cell))
                yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    ship_packages(spark, "weekcast")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "content").mapInArrow(decode, RATES_SCHEMA)
