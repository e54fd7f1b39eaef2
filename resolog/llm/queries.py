"""Ready-made runs over a folder of Parquet tables.

The folder holds ``documents`` (``doc_id, text, lang, source, n_chars``) and
``embeddings`` (``vec_id, embedding, label``). Each function reads its whole table
and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resolog.llm.bpe import encode_texts
from resolog.llm.centroids import cluster_vectors
from resolog.llm.embedding_neardup import near_duplicate_vectors
from resolog.llm.language_id import identify_languages
from resolog.llm.minhash_neardup import near_duplicate_classes
from resolog.llm.mixing import mix_sources
from resolog.llm.phrases import mine_phrases
from resolog.llm.pseudonyms import pseudonymize
from resolog.llm.quality_rules import judge_quality
from resolog.llm.repeated_passages import remove_repeated_passages
from resolog.llm.sharding import record_size, shard_of, shuffle_into_shards
from resolog.llm.token_counts import count_tokens
from resolog.session import fresh_dir
from resolog.tables import read

SHARDS = 40
TOKEN_LIMIT = 2048
#: Names the key of a run; production passes its secret to ``pseudonymize``.
DEMONSTRATION_KEY = "demonstration key"


def held_out() -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base filter and weakly supervised verdict for every document."""
    return judge_quality(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, train_on=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate texts for every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, through a count cache of its own."""
    counts = count_tokens(read(spark, data_dir, "documents"), fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5-2-1 mix of all sources takes from every document."""
    return mix_sources(read(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("source", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after a global shuffle, with a checksum of its text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    text = F.col("text")
    grown = shard_of(F.col("doc_id"), SHARDS + 1)
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        grown.alias("grown_shard"),
    )


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_texts(read(spark, data_dir, "documents").select("doc_id", "text"))
    return coded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def private_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms."""
    return pseudonymize(read(spark, data_dir, "documents"), DEMONSTRATION_KEY)


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most tightly bound phrases of every language."""
    return mine_phrases(read(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every usable embedding."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that leave every document with repeated passages, and a digest of the rest."""
    cut = remove_repeated_passages(read(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
