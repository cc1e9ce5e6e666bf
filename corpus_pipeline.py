"""From raw documents to shuffled training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run`` stores each result on
shared storage before the next stage reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washlens.llm import mixing, near_copies, piece_codec, secrets, toxicity
from washlens.llm.storage import free_name, small_or_shuffled, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity, learned from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, labels, score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    dropped = near_copies.near_copies(docs, words=5, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(small_or_shuffled(stored(dropped, "dropped")), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in shuffled order."""
    return mixing.mix_sources(docs, column=free_name(docs, "copy")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as 32-bit integers, and what they decode to as a digest."""
    coded = piece_codec.encode_and_decode(docs)
    return coded.select("doc_id", "source", "lang", "n_tokens", "piece_ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
