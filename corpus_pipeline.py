"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafwatch.llm import mixing, queries, secret_scan, simhash, toxicity
from leafwatch.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(docs, docs, queries.toxicity_labels(spark, sf_dir), ["junk", "toxic"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts give way to a mark."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source's documents, some twice and some left out, as its target asks."""
    return mixing.mixed(docs, F.array("source"), queries.source_targets, passes=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in training sequences of 2048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequences made from the documents below ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
