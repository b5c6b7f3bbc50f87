"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and tokenise a corpus.

Every stage takes the session, the documents that the stage before it kept and the
folder with the other tables. Its result is written to the shared folder before
the next stage reads it, so a lost executor never undoes a finished stage. All
stages but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.config import write_once
from layerwise.llm import decontaminate, mixing, quality, queries, simhash


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(spark, docs, folder)
    return docs.filter(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat the benchmark."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target shares."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files and report each document's place in them."""
    return queries.document_tokens(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
