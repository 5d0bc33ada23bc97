"""From raw documents to a token store: five stages, each a Spark job on what the one before kept.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as Parquet
and read again for the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.llm import decontaminate, mixing, queries, repetition, simhash
from natalstat.llm.shared import new_folder


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart whose ids are missing or shared, in order of id with missing ones last; only rows alike in all columns share it."""
    doc_id = F.col("doc_id")
    return F.struct(doc_id.isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("row"))


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that repeat themselves or have hardly any words."""
    return docs.where(repetition.repetition_rules(F.col("text"))["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the least id, or any if none has one."""
    keyed = docs.withColumn("_key", _row_key(docs))
    found = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    keyed = docs.withColumn("_key", _row_key(docs))
    found = decontaminate.contaminated(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    leaks = found.select(F.col("doc_id").alias("_key")).distinct().checkpoint()
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats and drops documents so that each source has its share of the words."""
    return mixing.repeated(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes the documents as token ids; returns where each stands in the store."""
    return queries.store_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("token output", store_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns the last one's result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
