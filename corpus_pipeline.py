"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables)`` that calls one operator. Its
result is written to a table in the shared checkpoint folder and read again as the next
stage's documents, so a lost executor never costs more than the stage at hand. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capacity_engine.llm import exact_dedup, language_id, mixing, near_copies, packing
from capacity_engine.llm.queries import tokenizer_file
from capacity_engine.session import materialize, read_table

LEAST_LANGUAGE_SCORE = 0.4


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in which the network, trained on the labelled ones, recognizes no language.

    Without any label there is no network, and every document that has a letter is kept.
    """
    network = language_id.train_network(docs)
    if network is None:
        return docs.where(language_id.has_letter("text"))
    judged = language_id.identify(docs.withColumnsRenamed({"score": "_own_score", "lang_pred": "_own_pred"}), network)
    kept = judged.where((judged["lang_pred"] != language_id.UNDETERMINED) & (judged["score"] >= LEAST_LANGUAGE_SCORE))
    return kept.drop("lang_pred", "score").withColumnsRenamed({"_own_score": "score", "_own_pred": "lang_pred"})


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def near_copies_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that has 80% of its five-word shingles in common."""
    return near_copies.drop_near_copies(docs, shingle_words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every document as often as the mix of sources needs it: not at all, once or up to three times."""
    return mixing.mixed_documents(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize, and give every piece of a document, with its ``token_ids``, its place in a training sequence."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(materialize(pieces, "token-pieces"))


STAGES = [
    ("language", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies_stage),
    ("source mix", source_mix),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
