"""A bounded, repeatable sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.session import shared_root

SAMPLE_ROWS = 20_000
SAMPLE_PARTS = 24


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int = SAMPLE_ROWS,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text, label) of at most ``limit`` labelled documents, the ones with the smallest id hashes.

    Only labels where ``usable`` holds and neither id nor label is null are drawn
    from; an id labelled twice takes its larger label.  The drawn ids are few
    enough to be broadcast, so only the sample's own texts are shuffled.  It is stored
    in the checkpoint folder, in few partitions, as fitting reads it several times.
    """
    shared_root(docs.sparkSession)
    known = labels.where(usable & F.col(doc_id).isNotNull() & F.col(label).isNotNull())
    drawn = known.orderBy(F.xxhash64(doc_id), doc_id, F.desc(label)).limit(limit).groupBy(F.col(doc_id).alias("id")).agg(
        F.max(label).cast("int").alias("label"))
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id").repartition(SAMPLE_PARTS).checkpoint()
