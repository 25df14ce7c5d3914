"""Session helpers and the shared work folder.

Stored tables, checkpoints and model folders live under the folder that the
cluster names in ``spark.checkpoint.dir``; every executor can reach it.  Only
when the setting is missing and Spark runs in local mode (tests, a laptop) does
this module pick a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# The folder picked for local mode, by application, where the setting is missing.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "weekcast", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``driver_memory`` takes effect only when this call starts the JVM (local
    mode runs every task inside the driver JVM).
    """
    builder = SparkSession.builder.appName(app_name).config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder named by ``spark.checkpoint.dir``; set only when it is unset in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors"
            )
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="weekcast-")
        root = _LOCAL_ROOTS[app]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (stable across runs)."""
    return "/".join([shared_root(spark), "weekcast", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the driver can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: dict[str, set[str]] = {}


def ship_packages(spark: SparkSession, *packages) -> None:
    """Make Python packages importable in executor Python workers (as ``--py-files`` would).

    Tasks that run Python (``mapInArrow``, ``applyInPandasWithState``) import
    helper functions from these packages.  Each package is zipped once per
    Spark application on the driver; Spark itself sends the archive to the executors.
    """
    import importlib
    import zipfile

    sc = spark.sparkContext
    done = _SHIPPED.setdefault(sc.applicationId, set())
    for pkg in packages:
        module = importlib.import_module(pkg) if isinstance(pkg, str) else pkg
        name = module.__name__.split(".")[0]
        if name in done:
            continue
        top = importlib.import_module(name)
        src = os.path.dirname(os.path.abspath(top.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="weekcast-pyfiles-"), f"{name}.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, names in os.walk(src):
                for n in names:
                    if n.endswith(".py") or n.endswith(".sql"):
                        full = os.path.join(folder, n)
                        z.write(full, os.path.join(name, os.path.relpath(full, src)))
        sc.addPyFile(archive)
        done.add(name)
