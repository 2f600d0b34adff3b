"""Jobs that apply the text operators to the stored tables.

Each takes (spark, data_dir), where data_dir holds documents.parquet and the tables that
go with it, and returns one DataFrame over every row of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (
    jaccard,
    language_model,
    leaks,
    neighbours,
    pages,
    periodic_runs,
    personal_data,
    pieces,
    quality,
    repeated_passages,
    spelling,
    toxicity,
)


def label_fold(parts: int) -> Column:
    """Which of so many parts a document falls into, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many SentencePiece tokens each document has, and digests of its ids and of the text decoded from them."""
    coded = pieces.encode_decode(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from labels outside the held-out fifth of ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), label_fold(5) != 0)
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(label_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: plain finds counted by kind and digested, and all finds with disguised ones."""
    found = personal_data.personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kinds, s.kind), s.start, s.end, s.kind.alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    plain = F.col("plain_spans")
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.concat(plain, "disguised_spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how much of their text that is, and of which items."""
    found = leaks.leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents belong together because they share most of their five-word shingles."""
    return jaccard.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("component", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document's text is, learnt from labels outside the held-out quarter of ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    forest = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), label_fold(4) != 2)
    return quality.score(docs, forest).select(
        "doc_id", F.coalesce(label_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is to a language model of the documents outside the held-out seventh of ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(label_fold(7) == 2, F.lit(False))
    found = language_model.score(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages that an earlier document has, and a digest of the others."""
    found = repeated_passages.without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with the most periods, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    # Runs come by start, then period, so the first of equal ones stays.
    most = F.reduce("runs", none, lambda best, r: F.when(best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of the documents with the more frequent word of which it is likely a misspelling."""
    return spelling.variants(docs).select("word", "form", "root", "n", "n_near", "form_n")
