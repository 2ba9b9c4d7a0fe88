"""From raw documents to the shards of a training corpus.

Each stage takes (spark, documents, folder of tables) and returns the
documents that go on, with the same columns; the last adds their places in
the shards.  ``run`` writes every stage's result and reads it again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import benchmark_overlap
from forecourt.llm.mixing import mix_sources
from forecourt.llm.quality import THRESHOLD, learn_quality, quality_score
from forecourt.llm.queries import table, training_labels
from forecourt.llm.sharding import shard_documents
from forecourt.llm.simhash import near_duplicates
from forecourt.operators.materialize import materialize


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    Null and empty texts are judged alike, repeated rows too; rows without an
    id are judged but never learned from.
    """
    score = quality_score(spark, learn_quality(documents, training_labels(table(spark, folder, "labels"))))
    return documents.where(score("text") >= THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Different texts under one id are judged each on its own.  Documents
    without an id stay only if none of their group has one.  Repeated rows are
    reduced to one; null, empty and blank texts are near duplicates.
    """
    columns = ["no_id", "doc_id", "text_hash"]
    keys = [F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text")]
    keyed = documents.select(F.struct(*(k.alias(c) for k, c in zip(keys, columns))).alias("doc_id"), "text")
    dropped = (near_duplicates(keyed).where("doc_id <> component_id").select("doc_id.*").distinct()
               .select(*(F.col(c).alias(f"dropped_{c}") for c in columns)))
    same = keys[2].eqNullSafe(F.col("dropped_text_hash")) & documents["doc_id"].eqNullSafe(F.col("dropped_doc_id"))
    return documents.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"]).select(*documents.columns)


def leave_out_benchmarks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain benchmark passages.

    Null and empty texts stay, and so do repeated rows.
    """
    return benchmark_overlap(documents, table(spark, folder, "benchmark")).where("not contaminated").select("document.*")


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources have their target shares.

    A document is taken three times at most.  A null source is a source like
    any other; null and empty texts have no size and come with their
    neighbours in the random order.
    """
    return mix_sources(documents)


def shard(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Place every document in a shard; all shards hold the same mixture.

    Each copy of a repeated row has a place of its own, whatever its text.
    """
    return shard_documents(documents)


STAGES = [("quality", keep_good_quality), ("near duplicates", keep_one_of_near_duplicates),
          ("benchmarks", leave_out_benchmarks), ("mixture", mix), ("shards", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded training corpus made from the folder's ``documents``."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), f"corpus_{name.replace(' ', '_')}")
    return documents
