"""Streaming aggregates kept current in a stored table.

A streaming aggregation in update mode emits, per micro-batch, the new running
values of the keys it touched; ``foreachBatch`` replaces those keys in a
versioned table.  Each version is tagged with its batch id, so a batch that is
re-run after a failure (``foreachBatch`` is at-least-once) is recognised and
skipped, and replacing keys with running totals is idempotent anyway.  State
and progress live in the checkpoint folder, so a stopped query resumes where it
committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.sources.stored import VersionedTable


def upsert_keys(table: VersionedTable, updates: DataFrame, keys: list[str], batch_id: int) -> None:
    tag = table.tag()
    if tag is not None and int(tag) >= batch_id:
        return
    current = table.read()
    merged = updates if current is None else (
        current.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*current.columns))
    )
    table.commit(merged, tag=str(batch_id))


def run_upsert_stream(spark: SparkSession, aggregated: DataFrame, keys: list[str], table_path: str,
                      checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Start ``aggregated`` (a streaming aggregate) writing into the versioned table at ``table_path``.

    With ``available_now`` the query processes what is there and stops; otherwise
    it keeps running on ``processing_time`` triggers and the handle is returned.
    """
    table = VersionedTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: for its keys and for its rows
        upsert_keys(table, batch, keys, batch_id)
        batch.unpersist()

    writer = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return table
    return writer.trigger(processingTime=processing_time or "1 minute").start()

