"""Each corpus operator applied to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafwatch.llm import (embeddings, language, licenses, mixing, order_minhash, packing, prefix_trie, quality,
                           secret_scan, simhash, token_counts, toxicity, whitening)


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.near_duplicates(documents(spark, data_dir), shingle_words=4, max_bits=4)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secret_scan.secret_spans(documents(spark, data_dir))
    number = [F.size(secret_scan.of_kind(F.col("base"), k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select(
        "row.doc_id", *number, F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"))


def packed(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies; checksums stand for the token ids."""
    pieces = packing.tokenized(docs, tokenizer("byte_bpe_50k.json"), 2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset at which each document's tokens lie."""
    return packed(documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens."""
    return token_counts.token_counts(documents(spark, data_dir), tokenizer("word_bpe_49k.json"), 2048)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.predict_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document says about its licence."""
    return licenses.license_scan(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, and the statistics behind it."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.quality(documents(spark, data_dir), labels)


def source_targets(sizes: dict) -> dict:
    """Sources weigh 5, 2, 1 and so on in order, share 150 % of all words and repeat at most once."""
    return mixing.targets_by_weight(sizes, [5, 2, 1], share=1.5, most=2)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    taken = mixing.mix(documents(spark, data_dir), F.array("source"), source_targets, passes=2)
    share = F.get("shares", F.lit(0))
    return taken.select("row.doc_id", "size", share["size"].alias("source_size"), share["target"].alias("target"),
                        (F.col("size") * F.col("copies")).alias("taken"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each vector belongs to."""
    return embeddings.similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of two categories: junk, which often comes with abuse, and toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being junk and toxic, and whether it counts as toxic."""
    docs = documents(spark, data_dir)
    found = toxicity.with_toxicity(docs, docs, toxicity_labels(spark, data_dir), ["junk", "toxic"])
    toxic = F.get("probabilities", F.lit(1))
    return found.select("row.doc_id", F.get("probabilities", F.lit(0)).alias("p_junk"), toxic.alias("p_toxic"),
                        (toxic >= 0.5).alias("toxic"))


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with that of its edited text and of the next document."""
    return order_minhash.edit_likeness(documents(spark, data_dir))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which conversations begin alike, if up to eight turns of each come from another one of five."""
    turns = prefix_trie.turn_digests(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    conv = F.col("conv_id")
    length = F.crc32(conv.cast("string").cast("binary")) % 9
    return prefix_trie.prefix_trie(*prefix_trie.with_openings(turns, conv - conv % 5, length))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector on the eight leading principal components, scaled to unit variance.

    deviation is null where it exceeds a long.
    """
    found = whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), components=8)
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
