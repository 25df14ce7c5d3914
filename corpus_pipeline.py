"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)``, where
``base_dir`` holds the tables ``documents``, ``labels`` and ``benchmark`` as Parquet,
and returns what it keeps; ``run`` stores every step's result in the shared folder and
feeds it to the next.  All steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.llm import decontamination, disclosure, mixing, near_duplicates, toxicity
from weekcast.llm.queries import repeating_weights
from weekcast.session import fresh_path
from weekcast.sources.stored import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents whose nearest labelled examples are toxic."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents that quote ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, inside the texts."""
    return disclosure.sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source by its weight and deal the documents to shuffled shards."""
    return mixing.write_order(mixing.mix_sources(docs, repeating_weights, prefix="mix_"), "mix_")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table and return the stored mix."""
    root = fresh_path(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), f"{root}/{name}")
    return docs
