"""Running block-wise Python over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weekcast.session import ship_packages


def free_prefix(*frames: DataFrame) -> str:
    """A prefix that no column of ``frames`` starts with, for columns that a step adds for itself."""
    prefix = "tmp_"
    while any(c.lower().startswith(prefix) for df in frames for c in df.columns):
        prefix += "_"
    return prefix


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType) -> DataFrame:
    """``df.mapInArrow`` with this library importable in the tasks."""
    ship_packages(df.sparkSession, "weekcast")
    return df.mapInArrow(step, schema)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], columns: str,
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns that ``compute`` derives from each batch.

    ``columns`` is a DDL list of what ``compute`` returns.  A column of ``df`` with
    the same name (case aside) is replaced, as ``withColumn`` does.  ``keep`` names
    the old columns to return; by default all.
    """
    new = T.StructType.fromDDL(columns)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    kept_names, new_names = [f.name for f in kept], [f.name for f in new]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept_names), *map(made.get, new_names)], names=kept_names + new_names)

    return map_batches(df, step, T.StructType([*kept, *new]))
