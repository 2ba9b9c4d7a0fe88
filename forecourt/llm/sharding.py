"""Shards that each hold the corpus's mixture of sources.

Rows of every source are put in a seeded random order; a row's fractional
rank is its place in that order divided by the size of its source.  Sorting
all rows by fractional rank interleaves the sources in proportion, so any
consecutive stretch has the mixture of the whole, and cutting the sorted
rows into equal stretches gives the shards.  Each source starts at its own
random offset below one rank, so that sources with few rows spread over the
shards instead of meeting in the middle ones.

Both sorts are range-partitioned (see ``ordering``): a source holding a
third of all rows is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.ordering import place_in_order

SHARDS = 16
SEED = 20240229


def interleave_into_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``documents`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (the
    row's place in its shard, without gaps from 0).

    Needs ``doc_id`` and ``source``; further columns are carried along, and
    input columns named ``shard`` or ``slot`` are replaced.  Row counts of
    two shards differ by one at most, and a source's rows in two shards by
    about one.  A null source is a source of its own; null or repeated ids
    and equal rows are separate rows like any other.  With fewer rows than
    shards some shards stay empty; an empty table gives an empty result.
    Give it narrow rows: every column goes through two sorts.
    """
    kept = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = documents.select(F.struct(*kept).alias("row"), source.alias("stratum"),
                            F.xxhash64(F.lit(seed), F.col("doc_id")).alias("shuffle"))
    ranked = place_in_order(rows, "stratum", ["shuffle"])
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("stratum")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    spread = ranked.select("row", F.lit("").alias("everything"), "shuffle",
                           ((F.col("position") + offset) / F.col("group_rows")).alias("fraction"))
    placed = place_in_order(spread, "everything", ["fraction", "shuffle"])
    shard = F.expr(f"position * {int(shards)} div group_rows")
    first_of_shard = F.expr(f"(shard * group_rows + {int(shards) - 1}) div {int(shards)}")
    return (placed.withColumn("shard", shard)
                  .select("row.*", F.col("shard").cast("int").alias("shard"),
                          (F.col("position") - first_of_shard).alias("slot")))


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``interleave_into_shards`` for wide rows: texts move once, when they
    join their places.  Rows may repeat; each copy has a place of its own.
    """
    kept = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    # Two hashes make a key of 128 bits for the content of a row.
    key = [F.xxhash64(F.lit(i), *kept).alias(f"key{i}") for i in (1, 2)]
    places = interleave_into_shards(documents.select("doc_id", "source", *key), shards, seed)
    contents = documents.select(F.struct(*kept).alias("row"), *key).dropDuplicates(["key1", "key2"])
    return places.drop("doc_id", "source").join(contents, ["key1", "key2"]).select("row.*", "shard", "slot")
