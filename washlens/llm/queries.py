"""Each operation over a folder of Parquet tables, with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washlens.llm import licenses, mixing, near_copies, near_vectors, personal, phrases, piece_codec, prefix_forest, secrets, token_totals, toxicity
from washlens.plans.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the known forms' spans, and all spans."""
    return secrets.secret_digests(secrets.find_secrets(table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in shuffled order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and their decoding, as counts and digests."""
    return piece_codec.token_digests(piece_codec.encode_and_decode(table(spark, folder, "documents")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of at least 0.8 over pairs of words."""
    return near_copies.near_copies(table(spark, folder, "documents"), words=2, percent=80)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the words that reveal it, as counts and spans."""
    return personal.personal_digests(personal.find_personal_data(table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fifth."""
    labels = table(spark, folder, "labels").where(~toxicity.held_out())
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), labels)
    return scored.select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.93, with their groups."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), least=0.93)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return prefix_forest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    found = licenses.find_licenses(table(spark, folder, "documents"))
    names = F.array_join(F.array_sort(F.array_distinct("notices.license")), ",")
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), names.alias("licenses"), "notices")


def token_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer, as the first batch of a store."""
    store = token_totals.TokenTotals(spark, fresh_dir(spark, "token-totals"))
    store.apply("documents", table(spark, folder, "documents"), tokenizer="byte_bpe_50k")
    return store.totals()


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most often, compared with apart."""
    return phrases.collocations(table(spark, folder, "documents"), least=30, top=2000)
