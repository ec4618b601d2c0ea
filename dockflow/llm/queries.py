"""Jobs of (spark, folder) that apply the operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import near_duplicates as near
from dockflow.llm import quality_rules as rules
from dockflow.llm import (
    decontamination,
    language_id,
    line_chunks,
    packing,
    pieces,
    rule_ensemble,
    sharding,
    token_sequences,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    """A word-level tokenizer file from the folder that every machine's TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return rules.judge(docs, rules.fit(docs, labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    ensemble = rule_ensemble.fit(docs, labels.where(_fold(3) != 1))
    return rule_ensemble.classify(docs, ensemble).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document, the items they come from, and the verdict."""
    docs, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = decontamination.summarise(decontamination.find_passages(docs, items))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-equal documents that each document belongs to, by four-word shingles."""
    found = near.find_groups(_table(spark, folder, "documents"), shingle=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    found = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer())
    return found.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal size in bytes; equal texts stay together."""
    found = sharding.assign_shards(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    known = language_id.fit(docs.where(_fold(4) != 2))
    return language_id.identify(docs, known).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def token_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed windows of 2048 token ids."""
    return token_sequences.pack_sequences(_table(spark, folder, "documents"), _tokenizer())


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.decode_ids(pieces.encode_texts(_table(spark, folder, "documents"), model), model)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the long passages that an earlier document has too."""
    return line_chunks.remove_shared_passages(_table(spark, folder, "documents"))
