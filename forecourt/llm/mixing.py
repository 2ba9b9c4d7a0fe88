"""Mixing sources to target weights.

Every source gets a share of the corpus's total size in proportion to its
weight, but no source is repeated more than ``MAX_EPOCHS`` times: what it
cannot fill is reshared among the others by weight.  A source whose target
is ``k`` sizes and a bit is taken whole ``k`` times; the rest is a weighted
sample without replacement by the exponential-key method (Efraimidis and
Spirakis): each document draws an exponential variate divided by its
quality weight, documents are sorted by it within the source, and a prefix
is taken whose summed size is as near to what is left as whole documents
allow.

The keys are hashes of the document id, so the chosen prefix is fully
described by one key per source: reruns agree, and documents are selected
by a join with that small table instead of moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.ordering import place_in_order
from forecourt.operators.materialize import materialize

MAX_EPOCHS = 3
SEED = 11
WORD = r"[^\x20\x09-\x0D]+"
NOT_PROSE = r"[^\p{L}\p{N}\s.,;:'-]"


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """0.05 to 1: the share of characters that are not markup or symbols.

    Null and empty texts weigh 0.05.
    """
    length = F.length(text)
    clean = length - F.regexp_count(text, F.lit(NOT_PROSE))
    return F.coalesce(F.greatest(F.lit(0.05), F.try_divide(clean, length)), F.lit(0.05))


def default_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... over sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", F.pmod(F.row_number().over(order) - 1, F.lit(3)) + 1)


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, weight, source_size) plus ``target``.

    ``target = min(max_epochs * source_size, level * weight)`` with the one
    level at which targets add up to the total size.  It is found by going
    through the sources in the order in which they reach their limits.
    """
    limit = F.col("source_size") * max_epochs
    by_limit = Window.orderBy(F.col("full_at"), F.col("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    levels = (sizes.withColumn("full_at", limit / F.col("weight"))
                   .withColumn("nth", F.row_number().over(by_limit))
                   .withColumn("level", (F.sum("source_size").over(everyone)
                                         - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                               / F.sum("weight").over(onward)))
    # The first source that the level leaves below its limit, and all after it, share what is left.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("nth", "level"))).over(everyone)["level"]
    return (levels.withColumn("shared_level", level)
                  .withColumn("target", F.least(limit.cast("double"),
                                                F.coalesce(F.col("shared_level"), F.lit(0.0)) * F.col("weight")))
                  .select("source", "weight", "source_size", "target"))


def sampling_key(doc_id: Column, quality: Column, seed: int = SEED) -> Column:
    """An exponential variate with rate ``quality``, fixed by the id."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.ln(uniform) / quality


def mixing_plan(rows: DataFrame, seed: int = SEED, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``epochs``
    (how often it is taken whole) and ``last_key``, ``last_id``: a document is
    taken once more if its (sampling key, id) is not after them (null: none).

    ``rows`` has ``doc_id``, ``source``, ``size`` and ``quality`` per document.
    """
    sizes = default_weights(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = materialize(
        source_targets(sizes, max_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix_targets")
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    keyed = rows.select(stratum.alias("stratum"), "doc_id", "size",
                        sampling_key(F.col("doc_id"), F.col("quality"), seed).alias("key"))
    placed = place_in_order(keyed, "stratum", ["key", "doc_id"], "size")
    rests = targets.select(stratum.alias("stratum"), "rest")
    last = (placed.join(rests, "stratum")
                  .where((F.col("rest") > 0) & (F.col("before") + F.col("size") / 2 <= F.col("rest")))
                  .groupBy("stratum").agg(F.max(F.struct("key", "doc_id")).alias("last")))
    return (targets.withColumn("stratum", stratum).join(last, "stratum", "left")
                   .select("source", "source_size", "target", F.col("epochs").cast("long").alias("epochs"),
                           F.col("last.key").alias("last_key"), F.col("last.doc_id").alias("last_id")))


def times_taken(documents: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``documents`` (with ``doc_id``, ``source``, ``quality``) plus the plan's
    ``source_size`` and ``target`` and ``times``, how often the mix takes the row.
    """
    p = plan.select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "last_key", "last_id")
    key = sampling_key(F.col("doc_id"), F.col("quality"), seed)
    once_more = (key < F.col("last_key")) | ((key == F.col("last_key"))
                                             & (F.col("doc_id").isNull() | (F.col("doc_id") <= F.col("last_id"))))
    return (documents.join(p, documents["source"].eqNullSafe(p["plan_source"]), "left")
                     .withColumn("times", F.col("epochs") + F.coalesce(once_more, F.lit(False)).cast("long"))
                     .drop("plan_source", "epochs", "last_key", "last_id"))


def mix_sources(documents: DataFrame, seed: int = SEED, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    Columns are those of ``documents`` (``doc_id``, ``text``, ``source`` and
    any others).  Null and empty texts have size 0.  Rows that share id and
    quality are taken together.  An empty table gives an empty result.
    """
    measured = materialize(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                            word_count(F.col("text")).alias("size"),
                                            quality_weight(F.col("text")).alias("quality")), "mix_sizes")
    plan = materialize(mixing_plan(measured, seed, max_epochs), "mix_plan")
    whole = documents.select(F.struct("*").alias("row"), "doc_id",
                             F.col("source").cast("string").alias("source"),
                             quality_weight(F.col("text")).alias("quality"))
    taken = times_taken(whole, plan, seed).where("times > 0")
    return (taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("copy"))
                 .select("row.*"))
