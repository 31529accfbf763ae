"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before kept, written as Parquet in between, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylens.llm import near_duplicates, packing, passages, secret_scan, toxicity
from vacancylens.llm.queries import tokenizer_file
from vacancylens.session import materialize, new_work_dir

# A document is rejected only if it is likelier toxic than not.
REJECTED = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that score as toxic; the labels come from ``sf_dir``."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model, REJECTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the lowest id of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, words=3, radius=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds as well."""
    return passages.remove_shared_passages(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    forest = secret_scan.train_secret_forest(secret_scan.example_findings(spark))
    return secret_scan.mask_secrets(docs, forest)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, placed in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
