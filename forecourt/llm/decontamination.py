"""Benchmark passages inside training documents.

A benchmark item is contained where ``WINDOW`` of its consecutive words (all
of them, if it has fewer) stand in a document.  The search is a
prefix-filtered set join over shingles, here pairs of neighbouring words.
Shingles are ordered by how rare they are in the documents.  A window that
is contained has all its shingles in the document, so its prefix, the part
that must be joined, is just the rarest one.  A match proposes one place
for the window; it is kept if the window fits there between the document's
first and last word, and is then verified word by word.

The shingles of the benchmark are broadcast only below ``BROADCAST_ROWS``
rows of fixed width; beyond that they are joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.words import words
from forecourt.operators.materialize import materialize

WINDOW = 13
BROADCAST_ROWS = 2_000_000


def shingles(word_array: Column, width: int) -> Column:
    """64-bit hashes of the neighbouring pairs (``width`` 2) or words (1), in order."""
    if width == 1:
        return F.transform(word_array, lambda w: F.xxhash64(w))
    following = F.slice(word_array, 2, F.greatest(F.size(word_array), F.lit(1)))
    pairs = F.zip_with(word_array, following, lambda a, b: F.xxhash64(a, b))
    return F.slice(pairs, 1, F.greatest(F.size(word_array) - 1, F.lit(0)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, phrase)``: every distinct window of every item, as an array of words."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    return items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), last + 1), lambda i: F.slice(F.col("words"), i, window))).alias("phrase")).distinct()


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` (stored, rows of fixed width), marked for broadcast if it has few enough rows."""
    return F.broadcast(small) if small.count() <= max_rows else small


def candidate_places(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(row_key, places)``: where windows may stand, per document that has any.

    ``documents`` has ``row_key`` and ``text``; ``windows`` must be stored.
    A place has ``start`` (words from 0), ``item_id`` and ``phrase``.
    """
    shortest = windows.agg(F.min(F.size("phrase"))).first()[0]
    width = min(2, shortest or 2)
    texts = documents.select("row_key", words(F.col("text")).alias("words"))
    # The array of words must not be needed beyond this step, or every shingle's row would carry it.
    # An outer explode keeps the optimizer from testing the array's size first, by making it again.
    narrow = texts.select("row_key", F.size("words").alias("n_words"), shingles(F.col("words"), width).alias("shingles"))
    in_documents = narrow.select("row_key", "n_words", F.posexplode_outer("shingles").alias("at", "shingle"))
    in_windows = windows.select("*", F.posexplode(shingles(F.col("phrase"), width)).alias("offset", "shingle"))
    known = bounded_broadcast(materialize(in_windows.select("shingle").distinct(), "benchmark_shingles"))
    frequency = materialize(in_documents.join(known, "shingle").groupBy("shingle")
                                        .agg(F.count(F.lit(1)).alias("frequency")), "shingle_frequency")
    # A window with a shingle that no document has can't occur.
    prefixes = (in_windows.join(frequency, "shingle", "left")
                .groupBy("item_id", "phrase")
                .agg(F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"))
                     .alias("rarest"))
                .where("rarest.frequency > 0")
                .select("rarest.shingle", "rarest.offset", "item_id", "phrase"))
    index = bounded_broadcast(materialize(prefixes, "benchmark_prefixes"), BROADCAST_ROWS // 10)
    start = F.col("at") - F.col("offset")
    return (in_documents.join(index, "shingle")
                        .where((start >= 0) & (start + F.size("phrase") <= F.col("n_words")))
                        .groupBy("row_key")
                        .agg(F.collect_set(F.struct(start.alias("start"), "item_id", "phrase")).alias("places")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``item_ids`` (those with occurring windows, as
    sorted strings), ``contaminated`` (at least one word and a twentieth of
    all words are hit) and ``document`` (the whole input row).  Null and wordless texts have no words and no
    hits; so have all documents if the benchmark is empty.  An item without
    id marks words but isn't listed.  Repeated rows stay repeated.
    """
    windows = materialize(benchmark_windows(benchmark, window), "benchmark_windows")
    # The key only brings places back to their text, where they are verified.
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"),
                             F.struct("*").alias("document"))
    places = candidate_places(keyed, windows)
    texts = keyed.join(places, "row_key", "left").select(
        "doc_id", "document", words(F.col("text")).alias("words"), "places")
    # Evaluated once per document with places only.
    real = F.when(F.col("places").isNotNull(), F.array_sort(F.filter(
        F.col("places"), lambda p: F.slice(F.col("words"), p["start"] + 1, F.size(p["phrase"])) == p["phrase"])))
    found = texts.select("doc_id", "document", F.size("words").cast("long").alias("n_words"), real.alias("found"))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def cover(done: Column, place: Column) -> Column:
        end = place["start"] + F.size(place["phrase"])
        new = F.greatest(end - F.greatest(done["end"], place["start"]), F.lit(0))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["hit"] + new).alias("hit"))

    hit = F.coalesce(F.aggregate("found", zero, cover, lambda done: done["hit"]), F.lit(0).cast("long"))
    ids = F.array_sort(F.array_distinct(F.array_compact(
        F.transform("found", lambda p: p["item_id"].cast("string")))))
    return (found.select("doc_id", "n_words", hit.alias("n_hit"),
                         F.coalesce(ids, F.array().cast("array<string>")).alias("item_ids"), "document")
                 .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))))
