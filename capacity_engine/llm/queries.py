"""Whole-table jobs over a folder of tables, each one operator with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capacity_engine.llm import (
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_copies,
    nearest,
    packing,
    pseudonyms,
    sharding,
    token_counts,
    toxicity,
)
from capacity_engine.session import materialize, read_table

TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", *exact_dedup.RESULT_COLUMNS)


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the words that a mix by source weights takes of it."""
    mixed = mixing.mix(read_table(spark, tables, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes; copies of a text share a shard."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_by_bytes(docs, whole_texts=True).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    docs = read_table(spark, tables, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")).drop("token_ids")
    return packing.pack(materialize(pieces, "token-pieces"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens, and whether they are more than a context of 4096 holds."""
    counts = token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = materialize(nearest.whole_vectors(read_table(spark, tables, "embeddings")), "whole-vectors")
    return nearest.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS point FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.point, v.point)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id % 50 = 0 AND v.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, from a network trained on the labels of those not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = language_id.is_held_out()
    network = language_id.train_network(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), network).drop("text")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies: 85% of three-word shingles in common, directly or in steps."""
    docs = read_table(spark, tables, "documents")
    return near_copies.group_near_copies(docs, shingle_words=3, percent=85).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def pseudonymized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal numbers, addresses and dates replaced by keyed pseudonyms."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key=os.environ.get("PSEUDONYM_KEY", "change-this-key"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in a document, with its place and how much of the template it covers."""
    return licenses.find_licenses(read_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, from a factorization machine trained on the labels of those not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = language_id.is_held_out()
    machine = toxicity.train_machine(docs, read_table(spark, tables, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), machine).drop("text")
