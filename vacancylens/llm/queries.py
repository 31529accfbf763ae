"""The text and embedding operators with their production settings, over whole tables.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylens.llm import bpe, fingerprints, importance, infill, language, licenses, near_duplicates, neighbours
from vacancylens.llm import packing, passages, secret_scan, surrogates, toxicity

SURROGATE_KEY = "vacancylens.surrogateKey"
RANKS = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_file(name: str = RANKS) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document took no part in training; one without an id never does."""
    return (~F.coalesce(toxicity.training_rows(), F.lit(False))).alias("held_out")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of each document and of an edited version, to see how much an edit moves it."""
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.fingerprint_report(_read(spark, tables_dir, "documents"), blocks)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return neighbours.embedding_duplicates(_read(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer_file())
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of each document and of the text they decode to."""
    return bpe.encode_texts(_read(spark, tables_dir, "documents"), tokenizer_file(), decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(_read(spark, tables_dir, "documents"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in the documents, by place; the values themselves are left out."""
    forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark))
    return secret_scan.scan_secrets(_read(spark, tables_dir, "documents"), forest).drop("value")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in at most three bits."""
    groups = near_duplicates.near_duplicate_groups(_read(spark, tables_dir, "documents"), words=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by surrogates.

    The key comes from the setting ``vacancylens.surrogateKey``.  A session without one draws a key at
    random and keeps it, so its surrogates agree with each other but with those of no other session.
    """
    key = spark.conf.get(SURROGATE_KEY, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(SURROGATE_KEY, key)
    return surrogates.pseudonymize(_read(spark, tables_dir, "documents"), key.encode())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, _read(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _read(spark, tables_dir, "documents")
    prototypes = language.train_languages(docs.where(toxicity.training_rows()))
    found = language.identify_languages(docs, prototypes)
    return found.select("doc_id", held_out(), "lang_pred", "score")


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How half of the documents are arranged for infilling, and that each can be put back in order."""
    return infill.infill_documents(_read(spark, tables_dir, "documents")).drop("output")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes; phrases that name one are counted apart."""
    found = licenses.find_licenses(_read(spark, tables_dir, "documents"))
    phrases = F.filter("found", lambda f: f["base"])

    def labels(listed: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(listed, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda f: f["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda f: f["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by their likeness to the benchmark texts."""
    docs, target = (_read(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target).drop("n_words")
