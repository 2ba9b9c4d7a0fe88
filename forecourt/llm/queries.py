"""The operators applied to a folder of tables.

Every function takes (spark, folder), reads ``documents.parquet`` and what
else it needs from the folder, and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing
from forecourt.llm.byte_pairs import Vocabulary, decode_ids, encode_documents
from forecourt.llm.clustering import k_means
from forecourt.llm.decontamination import benchmark_overlap
from forecourt.llm.exact_dedup import exact_duplicates
from forecourt.llm.license_scan import find_licenses
from forecourt.llm.manifest import build_manifest, fold, inclusion_proofs, row_digest, siblings
from forecourt.llm.pseudo_likelihood import pseudo_log_likelihood
from forecourt.llm.quality import THRESHOLD, learn_quality, quality_score
from forecourt.llm.sharding import SHARDS, interleave_into_shards
from forecourt.llm.simhash import near_duplicates
from forecourt.llm.surrogates import replace_personal_data
from forecourt.llm.token_counts import count_tokens, read_model
from forecourt.llm.words import lower_ascii
from forecourt.operators.materialize import materialize
from forecourt.session import table_path

TOKEN_LIMIT = 4_096
TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CLUSTERS = 8
DIMENSIONS = 64
# Names the setting that holds the key of the surrogates; the default is for trials only.
SECRET_SETTING = "spark.forecourt.surrogate.key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with personal data replaced: ``doc_id``, ``text``, ``n_replaced``."""
    secret = spark.conf.get(SECRET_SETTING, "trial key")
    return replace_personal_data(table(spark, folder, "documents").select("doc_id", "text"), secret)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens, and whether a text exceeds the context length."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    counts = count_tokens(table(spark, folder, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo log likelihood of every text under a model trained on all of them."""
    return pseudo_log_likelihood(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with a checksum of its text."""
    return assign_shards(table(spark, folder, "documents"))


def assign_shards(documents: DataFrame) -> DataFrame:
    """The manifest of ``SHARDS`` shards with the corpus's mixture of sources.

    ``law`` names what holds between shards: row counts differ by one at most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return interleave_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every text, with the places of exact phrases."""
    spans = F.col("spans")
    exact = F.filter(spans, lambda s: s["exact"])

    def labels(found):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))))

    return find_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("score"), "spans")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture of sources takes."""
    documents = table(spark, folder, "documents")
    measured = materialize(documents.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
        mixing.quality_weight(F.col("text")).alias("quality")), "mix_sizes")
    taken = mixing.times_taken(measured, materialize(mixing.mixing_plan(measured), "mix_plan"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text and the smallest id of its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from; a fifth of all ids is held out for evaluation."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id):
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a text is of good quality, and the decision at ``THRESHOLD``."""
    documents = table(spark, folder, "documents")
    score = quality_score(spark, learn_quality(documents, training_labels(table(spark, folder, "labels"))))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
                     .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every text's token ids, and the digest of the text they stand for."""
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    encoded = encode_documents(table(spark, folder, "documents"), vocabulary)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(encoded, vocabulary), 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every complete embedding."""
    return cluster_embeddings(table(spark, folder, "embeddings"))


def cluster_embeddings(embeddings: DataFrame) -> DataFrame:
    """k-means over embeddings in steps of 1/1024.

    Embeddings of another length and those with null or non-finite components
    are left out.  The first centroids are the vectors whose ids have the
    smallest digests.
    """
    complete = (F.size("embedding") == DIMENSIONS) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = embeddings.where(complete).select("vec_id", steps.alias("vector"))
    order = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = [row["vector"] for row in vectors.orderBy(order, "vector").limit(CLUSTERS).collect()]
    return k_means(vectors, start or [[0] * DIMENSIONS]).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the dataset's Merkle manifest, and whether its proof still holds."""
    return check_proofs(table(spark, folder, "documents"))


def check_proofs(documents: DataFrame) -> DataFrame:
    """Proofs for all documents, tried on the rows as they are and, for a
    third of the ids, on rows whose text was lower-cased: these must fail."""
    def leaf(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    is_changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    shown = F.when(is_changed, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    rows = documents.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(shown).alias("shown_leaf"))
    manifest = build_manifest(rows, "lang", "doc_id")
    return (inclusion_proofs(manifest, manifest.leaves)
            .select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
                    F.sha2(siblings("path"), 256).alias("proof_sha256"), fold("shown_leaf", "path").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
