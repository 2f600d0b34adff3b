"""A pipeline that prepares the documents table for training, one stored table per stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import jaccard, leaks, personal_data, pieces, toxicity
from tidemart.llm.reports import label_fold
from tidemart.sources.store import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), label_fold(5) != 0)
    return toxicity.score(docs, model, score_col="_toxic").where("_toxic < 0.5").drop("_toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, and all that belong to no group.

    Rows with the same id and text are one document, of which one row stays. Documents that share an id, or have none,
    are told apart by their texts; one without an id stays only if its whole group has none.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = jaccard.near_duplicates(rows.select("key", "row.text"), "key").select("key", "component").distinct()
    ids = rows.select("key", "row.doc_id").distinct()
    smallest = F.min(F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "key"))
    first = groups.join(ids, "key").groupBy("component").agg(smallest.alias("first")).select("first.key")
    return rows.dropDuplicates(["key"]).join(first, "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; a column n_chars, where there is one, counts the new text."""
    masked = personal_data.mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents."""
    return pieces.encode_decode(docs).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each run keeps its tables in a folder of its own on shared storage."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
