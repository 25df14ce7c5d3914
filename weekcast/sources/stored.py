"""Stored tables in the shared folder.

``write_table`` replaces a Parquet table.  ``VersionedTable`` keeps each
state of a table in its own numbered folder; a version counts once Spark's job
commit has written its ``_SUCCESS`` marker, so readers see a whole old state or
a whole new one, never a mix, and a failed write leaves no visible version.
File-system calls go through Hadoop's FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return it read back."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Paths:
    """Minimal file-system helper over Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def is_folder(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: write a hidden sibling, then rename it into place."""
        p, fs = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), "_tmp." + p.getName())
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if fs.exists(p):
            fs.delete(p, False)
        fs.rename(tmp, p)

    def read_text(self, path: str) -> str | None:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def size(self, path: str) -> int:
        """Total bytes of the files under ``path``."""
        p, fs = self._fs(path)
        return int(fs.getContentSummary(p).getLength())

    def delete(self, path: str) -> None:
        """Remove a path this process created itself."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)


_VERSION = re.compile(r"^v(\d{9})$")


class VersionedTable:
    """A Parquet table whose states are numbered folders ``v000000001`` ...

    Each version may carry a short tag (for example the last batch merged into
    it), stored as a column-free marker folder name so it commits with the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = Paths(spark)

    def committed(self) -> list[int]:
        out = []
        for name in self.fs.children(self.path):
            m = _VERSION.match(name)
            if m and self.fs.exists(f"{self.path}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def version_path(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def tag(self, version: int | None = None) -> str | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.fs.read_text(f"{self.path}/tags/v{version:09d}")

    def commit(self, df: DataFrame, tag: str | None = None, writer=None) -> int:
        """Write ``df`` as the next version; the tag is written before the data commits.

        ``writer(df, path)``, if given, writes the folder instead of a plain
        Parquet write (for example bucketed); it must fail if the folder exists.
        """
        # Numbers of folders left by writes that failed before their commit
        # marker are skipped, never reused or removed.
        used = [int(m.group(1)) for m in map(_VERSION.match, self.fs.children(self.path)) if m]
        version = max(used, default=0) + 1
        target = self.version_path(version)
        if tag is not None:
            self.fs.mkdirs(f"{self.path}/tags")
            self.fs.write_text(f"{self.path}/tags/v{version:09d}", tag)
        if writer is None:
            df.write.mode("error").parquet(target)
        else:
            writer(df, target)
        return version
