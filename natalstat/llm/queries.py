"""Every operator of this package over its whole table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalstat.llm import decontaminate, lattice, main_text, minhash, mixing, personal_data, repetition, simhash, token_store, toxicity, warc
from natalstat.llm.shared import new_folder

END_ID = 2


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repetition_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition counts and a verdict for each document."""
    return repetition.repetition_report(_table(spark, source_dir, "documents"))


def store_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the documents to a new token store and reads back where each stands, its length and checksum."""
    path = new_folder(docs.sparkSession, "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_tokens(docs, file, path, END_ID)
    return token_store.read_tokens(docs.sparkSession, path, with_tokens=False)


def token_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of each document, stored and read back."""
    return store_documents(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each document and the least id of those it is a near copy of."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document."""
    return mixing.mixed(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and the similarity."""
    return decontaminate.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article in each page."""
    return main_text.page_texts(_table(spark, source_dir, "pages"))


def subword_scores(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log-probability of each document under word unigrams and under the subword lattice."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lattice.document_scores(_table(spark, source_dir, "documents"), file)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that are likely toxic, learned from the labelled ones."""
    return toxicity.toxic_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_spans(_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's record, read back after the pages were written to WARC archives."""
    path = new_folder(spark, "warc")
    warc.write_archives(_table(spark, source_dir, "pages"), path)
    return warc.page_records(spark, path)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The least id of the documents whose five-word shingles largely agree with each document's."""
    return minhash.similar_documents(_table(spark, source_dir, "documents"))
